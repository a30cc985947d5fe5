WITH k AS (SELECT * FROM kpi_daily WHERE day <= 0),
daily AS (
    SELECT auction_id, plate, day,
           max(cum_bids) AS cum_bids, max(cum_cav) AS cum_cav, max(cum_insp) AS cum_insp,
           max(cum_mi) AS cum_mi, max(cum_visits) AS cum_visits, max(cum_unique_visits) AS cum_unique_visits
    FROM k GROUP BY auction_id, plate, day
), grid AS (
    SELECT auction_id, plate, unnest(range(-15, 1))::INTEGER AS day FROM (SELECT DISTINCT auction_id, plate FROM k)
), known AS (
    SELECT g.auction_id, g.plate, g.day, count(*) FILTER (d.day = g.day) AS reported,
           arg_max(d.cum_bids, d.day) FILTER (d.cum_bids IS NOT NULL) AS cum_bids,
           arg_max(d.cum_cav, d.day) FILTER (d.cum_cav IS NOT NULL) AS cum_cav,
           arg_max(d.cum_insp, d.day) FILTER (d.cum_insp IS NOT NULL) AS cum_insp,
           arg_max(d.cum_mi, d.day) FILTER (d.cum_mi IS NOT NULL) AS cum_mi,
           arg_max(d.cum_visits, d.day) FILTER (d.cum_visits IS NOT NULL) AS cum_visits,
           arg_max(d.cum_unique_visits, d.day) FILTER (d.cum_unique_visits IS NOT NULL) AS cum_unique_visits
    FROM grid g LEFT JOIN daily d ON d.auction_id = g.auction_id AND d.plate = g.plate AND d.day <= g.day
    GROUP BY g.auction_id, g.plate, g.day
)
SELECT auction_id, day, sum(reported)::BIGINT AS n_reported,
       coalesce(sum(cum_bids), 0)::BIGINT AS cum_bids, coalesce(sum(cum_cav), 0)::BIGINT AS cum_cav,
       coalesce(sum(cum_insp), 0)::BIGINT AS cum_insp, coalesce(sum(cum_mi), 0)::BIGINT AS cum_mi,
       coalesce(sum(cum_visits), 0)::BIGINT AS cum_visits, coalesce(sum(cum_unique_visits), 0)::BIGINT AS cum_unique_visits
FROM known GROUP BY auction_id, day
