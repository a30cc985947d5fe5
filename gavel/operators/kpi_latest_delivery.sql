SELECT auction_id, plate, day, cum_bids, cum_cav, cum_insp, cum_mi, cum_visits, cum_unique_visits, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY auction_id, plate, day ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM kpi_daily)
) WHERE rn = 1
