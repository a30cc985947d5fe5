WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY auction_id, plate, lot_id, cutoff_day ORDER BY published_at DESC) AS rn
        FROM bid_forecasts
    ) WHERE rn = 1
),
pairs AS (
    SELECT c.auction_id, c.cutoff_day, c.predicted_bids AS p, coalesce(l.bids, 0)::DOUBLE AS a
    FROM cur c JOIN (SELECT DISTINCT lot_id, bids FROM lots) l ON c.lot_id = l.lot_id
    WHERE c.predicted_bids IS NOT NULL
)
SELECT auction_id, cutoff_day, count(*)::BIGINT AS n, avg(abs(p - a)) AS mae, avg(p - a) AS bias,
       avg(p) AS mean_predicted, avg(a) AS mean_actual
FROM pairs GROUP BY auction_id, cutoff_day
