WITH chosen(auction_id) AS (VALUES (1432), (1433)),
src AS (
    SELECT 'lots' AS source, auction_id FROM lots
    UNION ALL SELECT 'kpi_daily', auction_id FROM kpi_daily
    UNION ALL SELECT 'projections', auction_id FROM projections
),
names(source) AS (VALUES ('lots'), ('kpi_daily'), ('projections'))
SELECT n.source, c.auction_id::INTEGER AS auction_id,
       (SELECT count(*) FROM src s WHERE s.source = n.source AND s.auction_id = c.auction_id)::BIGINT AS rows
FROM names n CROSS JOIN chosen c
