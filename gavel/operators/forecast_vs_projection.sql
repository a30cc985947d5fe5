WITH current AS (
    SELECT * FROM bid_forecasts
    QUALIFY row_number() OVER (PARTITION BY auction_id, plate, lot_id, cutoff_day ORDER BY published_at DESC) = 1
),
b AS (SELECT DISTINCT lot_id, coalesce(bids, 0)::DOUBLE AS bids FROM lots),
p AS (SELECT auction_id, plate, max(projection) AS projection FROM projections GROUP BY auction_id, plate),
e AS (
    SELECT cutoff_day, abs(predicted_bids - bids) AS ours, abs(projection - bids) AS theirs
    FROM current JOIN b USING (lot_id) JOIN p USING (auction_id, plate)
    WHERE predicted_bids IS NOT NULL AND projection IS NOT NULL
)
SELECT cutoff_day, count(*) AS n, avg(ours) AS forecast_mae, avg(theirs) AS projection_mae,
       count(*) FILTER (ours < theirs) AS forecast_closer, count(*) FILTER (ours > theirs) AS projection_closer
FROM e GROUP BY cutoff_day
