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
counts AS (SELECT auction_id, brand, count(*) AS n FROM elig GROUP BY auction_id, brand),
hhi AS (SELECT auction_id, sum(n::DOUBLE * n::DOUBLE) / (sum(n::DOUBLE) * sum(n::DOUBLE)) AS brand_hhi FROM counts GROUP BY auction_id)
SELECT e.lot_id, e.auction_id, h.brand_hhi FROM elig e LEFT JOIN hhi h ON e.auction_id = h.auction_id
