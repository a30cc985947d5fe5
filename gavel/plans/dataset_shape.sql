WITH features AS ({training_features})
SELECT 'training_features' AS dataset, count(*)::BIGINT AS rows, 108 AS columns FROM features
UNION ALL
SELECT 'scoring_features', (
    SELECT count(*) FROM (SELECT DISTINCT * FROM lots)
    WHERE auction_id = 1432 AND mileage IS NOT NULL AND status = 'CONFIRMADO')::BIGINT, 107
