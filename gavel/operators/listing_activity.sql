WITH daily AS (
    SELECT auction_id, plate, day,
           max(cum_bids) AS cum_bids, max(cum_cav) AS cum_cav, max(cum_insp) AS cum_insp,
           max(cum_mi) AS cum_mi, max(cum_visits) AS cum_visits, max(cum_unique_visits) AS cum_unique_visits
    FROM kpi_daily WHERE day <= -2
    GROUP BY auction_id, plate, day
), grown AS (
    SELECT auction_id, plate, day,
           (day - lag(day) OVER (PARTITION BY auction_id, plate ORDER BY day))::INTEGER AS gap_days,
           cum_bids - coalesce(last_value(cum_bids IGNORE NULLS) OVER before, 0) AS new_bids,
           cum_cav - coalesce(last_value(cum_cav IGNORE NULLS) OVER before, 0) AS new_cav,
           cum_insp - coalesce(last_value(cum_insp IGNORE NULLS) OVER before, 0) AS new_insp,
           cum_mi - coalesce(last_value(cum_mi IGNORE NULLS) OVER before, 0) AS new_mi,
           cum_visits - coalesce(last_value(cum_visits IGNORE NULLS) OVER before, 0) AS new_visits,
           cum_unique_visits - coalesce(last_value(cum_unique_visits IGNORE NULLS) OVER before, 0) AS new_unique_visits
    FROM daily
    WINDOW before AS (PARTITION BY auction_id, plate ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM grown WHERE day >= -15
