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
snap AS (
    SELECT auction_id, plate,
        max(CASE WHEN day = -2 THEN cum_cav END) AS cum_cav,
        max(CASE WHEN day = -2 THEN cum_insp END) AS cum_insp,
        max(CASE WHEN day = -2 THEN cum_mi END) AS cum_mi,
        max(CASE WHEN day = -2 THEN cum_visits END) AS cum_visits,
        max(CASE WHEN day = -2 THEN cum_unique_visits END) AS cum_unique_visits,
        max(CASE WHEN day = -2 THEN cum_bids END) AS cum_bids
    FROM kpi_daily WHERE day = -2 GROUP BY auction_id, plate
),
proj AS (SELECT auction_id, plate, max(projection) AS projection FROM projections GROUP BY auction_id, plate)
SELECT e.lot_id, e.auction_id, e.plate, b.n::BIGINT AS price_band_count,
       s.cum_cav, s.cum_insp, s.cum_mi, s.cum_visits, s.cum_unique_visits, s.cum_bids,
       coalesce(p.projection, 0.0) AS projection
FROM elig e
LEFT JOIN band b ON e.auction_id = b.auction_id AND e.plate = b.plate
LEFT JOIN snap s ON e.auction_id = s.auction_id AND e.plate = s.plate
LEFT JOIN proj p ON e.auction_id = p.auction_id AND e.plate = p.plate
