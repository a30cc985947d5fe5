WITH features AS ({training_features}),
xy AS (SELECT coalesce(counters['cum_bids'], 0)::DOUBLE AS x, coalesce(bids, 0)::DOUBLE AS y FROM features)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson
FROM xy
