WITH latest AS (
    SELECT auction_id, lot_id, predicted_bids FROM bid_forecasts
    QUALIFY row_number() OVER (PARTITION BY auction_id, lot_id ORDER BY published_at DESC, cutoff_day DESC) = 1
),
b AS (SELECT DISTINCT lot_id, coalesce(bids, 0) AS bids FROM lots)
SELECT f.auction_id, a.auction_date, count(*) AS n_lots, sum(f.predicted_bids) AS forecast_total,
       avg(CASE WHEN f.predicted_bids < 1 THEN 1.0 ELSE 0.0 END) AS share_below_one,
       CASE WHEN a.auction_date <= DATE '2026-03-31' THEN coalesce(sum(b.bids), 0)::BIGINT END AS actual_total
FROM latest f LEFT JOIN b USING (lot_id) LEFT JOIN auctions a ON a.auction_id = f.auction_id
WHERE f.predicted_bids IS NOT NULL
GROUP BY f.auction_id, a.auction_date
