WITH v AS (
    SELECT DISTINCT e.lot_id, e.auction_id, e.plate, e.auction_date, coalesce(l.bids, 0) AS bids, l.min_price
    FROM ({eligible_training_lots}) e JOIN lots l USING (lot_id)
    WHERE NOT regexp_matches(e.plate, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z')
), earlier AS (
    SELECT v.lot_id, v.auction_id, v.plate, count(DISTINCT o.auction_id) AS earlier_auctions, max(o.auction_date) AS last_date
    FROM v JOIN v o ON o.plate = v.plate AND o.auction_date < v.auction_date
    GROUP BY v.lot_id, v.auction_id, v.plate
)
SELECT e.lot_id, e.auction_id, e.plate, e.earlier_auctions, e.last_date,
       max(o.bids) AS last_bids, min(o.min_price) AS last_min_price
FROM earlier e JOIN v o ON o.plate = e.plate AND o.auction_date = e.last_date
GROUP BY ALL
