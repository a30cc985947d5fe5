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
)
SELECT e.lot_id, e.auction_id, e.plate,
       EXISTS (SELECT 1 FROM kpi_daily k WHERE k.auction_id = e.auction_id AND k.plate = e.plate AND k.day <> -2) AS has_history
FROM elig e
WHERE NOT EXISTS (SELECT 1 FROM kpi_daily k WHERE k.auction_id = e.auction_id AND k.plate = e.plate AND k.day = -2)
