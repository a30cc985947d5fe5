WITH lots_d AS (SELECT DISTINCT * FROM lots),
auc AS (
    SELECT auction_id, auction_date FROM auctions
    WHERE auction_type = 3 AND auction_name IS NOT NULL
      AND strpos(upper(auction_name), 'FICTICIO') = 0 AND strpos(upper(auction_name), 'PRUEBA') = 0
      AND auction_date BETWEEN DATE '2022-01-01' AND DATE '2026-03-31'
      AND auction_id >= 1219 AND auction_id < 9999 AND auction_id NOT IN (1366, 1370, 1373)
),
elig AS (
    SELECT l.*, a.auction_date FROM lots_d l JOIN auc a ON l.auction_id = a.auction_id
    WHERE l.mileage IS NOT NULL AND l.status = 'CONFIRMADO'
),
typed AS (
    SELECT lot_id, auction_id, plate, upper(family) AS vehicle_type, ref_price FROM elig
),
pairs AS (
    SELECT l.auction_id, l.lot_id, l.plate, o.lot_id AS other_lot_id
    FROM typed l JOIN typed o
      ON l.auction_id = o.auction_id AND l.vehicle_type = o.vehicle_type
     AND o.ref_price BETWEEN l.ref_price * 0.9 AND l.ref_price * 1.1
    WHERE l.ref_price >= 0 AND o.ref_price >= 0
),
band AS (SELECT auction_id, plate, count(*) AS n FROM pairs WHERE plate IS NOT NULL GROUP BY auction_id, plate),
counts AS (SELECT auction_id, brand, count(*) AS n FROM elig GROUP BY auction_id, brand),
hhi AS (SELECT auction_id, sum(n::DOUBLE * n::DOUBLE) / (sum(n::DOUBLE) * sum(n::DOUBLE)) AS brand_hhi FROM counts GROUP BY auction_id)
SELECT e.lot_id, e.auction_id,
       (count(*) OVER (PARTITION BY e.auction_id, e.brand, e.model))::BIGINT AS similar_lots,
       (count(*) OVER (PARTITION BY e.auction_id))::BIGINT AS lots_in_auction,
       h.brand_hhi,
       b.n::BIGINT AS price_band_count
FROM elig e
LEFT JOIN hhi h ON e.auction_id = h.auction_id
LEFT JOIN band b ON e.auction_id = b.auction_id AND e.plate = b.plate
