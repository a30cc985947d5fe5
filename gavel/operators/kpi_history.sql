SELECT auction_id, plate, day, cum_bids, cum_cav, cum_insp, cum_mi, cum_visits, cum_unique_visits, loaded_at
FROM kpi_daily WHERE day BETWEEN -15 AND -3
