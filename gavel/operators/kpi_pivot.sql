SELECT auction_id, plate, CAST(MAP {'bids_d15': max(CASE WHEN day = -15 THEN cum_bids END), 'bids_d14': max(CASE WHEN day = -14 THEN cum_bids END), 'bids_d13': max(CASE WHEN day = -13 THEN cum_bids END), 'bids_d12': max(CASE WHEN day = -12 THEN cum_bids END), 'bids_d11': max(CASE WHEN day = -11 THEN cum_bids END), 'bids_d10': max(CASE WHEN day = -10 THEN cum_bids END), 'bids_d9': max(CASE WHEN day = -9 THEN cum_bids END), 'bids_d8': max(CASE WHEN day = -8 THEN cum_bids END), 'bids_d7': max(CASE WHEN day = -7 THEN cum_bids END), 'bids_d6': max(CASE WHEN day = -6 THEN cum_bids END), 'bids_d5': max(CASE WHEN day = -5 THEN cum_bids END), 'bids_d4': max(CASE WHEN day = -4 THEN cum_bids END), 'bids_d3': max(CASE WHEN day = -3 THEN cum_bids END), 'cav_d15': max(CASE WHEN day = -15 THEN cum_cav END), 'cav_d14': max(CASE WHEN day = -14 THEN cum_cav END), 'cav_d13': max(CASE WHEN day = -13 THEN cum_cav END), 'cav_d12': max(CASE WHEN day = -12 THEN cum_cav END), 'cav_d11': max(CASE WHEN day = -11 THEN cum_cav END), 'cav_d10': max(CASE WHEN day = -10 THEN cum_cav END), 'cav_d9': max(CASE WHEN day = -9 THEN cum_cav END), 'cav_d8': max(CASE WHEN day = -8 THEN cum_cav END), 'cav_d7': max(CASE WHEN day = -7 THEN cum_cav END), 'cav_d6': max(CASE WHEN day = -6 THEN cum_cav END), 'cav_d5': max(CASE WHEN day = -5 THEN cum_cav END), 'cav_d4': max(CASE WHEN day = -4 THEN cum_cav END), 'cav_d3': max(CASE WHEN day = -3 THEN cum_cav END), 'insp_d15': max(CASE WHEN day = -15 THEN cum_insp END), 'insp_d14': max(CASE WHEN day = -14 THEN cum_insp END), 'insp_d13': max(CASE WHEN day = -13 THEN cum_insp END), 'insp_d12': max(CASE WHEN day = -12 THEN cum_insp END), 'insp_d11': max(CASE WHEN day = -11 THEN cum_insp END), 'insp_d10': max(CASE WHEN day = -10 THEN cum_insp END), 'insp_d9': max(CASE WHEN day = -9 THEN cum_insp END), 'insp_d8': max(CASE WHEN day = -8 THEN cum_insp END), 'insp_d7': max(CASE WHEN day = -7 THEN cum_insp END), 'insp_d6': max(CASE WHEN day = -6 THEN cum_insp END), 'insp_d5': max(CASE WHEN day = -5 THEN cum_insp END), 'insp_d4': max(CASE WHEN day = -4 THEN cum_insp END), 'insp_d3': max(CASE WHEN day = -3 THEN cum_insp END), 'mi_d15': max(CASE WHEN day = -15 THEN cum_mi END), 'mi_d14': max(CASE WHEN day = -14 THEN cum_mi END), 'mi_d13': max(CASE WHEN day = -13 THEN cum_mi END), 'mi_d12': max(CASE WHEN day = -12 THEN cum_mi END), 'mi_d11': max(CASE WHEN day = -11 THEN cum_mi END), 'mi_d10': max(CASE WHEN day = -10 THEN cum_mi END), 'mi_d9': max(CASE WHEN day = -9 THEN cum_mi END), 'mi_d8': max(CASE WHEN day = -8 THEN cum_mi END), 'mi_d7': max(CASE WHEN day = -7 THEN cum_mi END), 'mi_d6': max(CASE WHEN day = -6 THEN cum_mi END), 'mi_d5': max(CASE WHEN day = -5 THEN cum_mi END), 'mi_d4': max(CASE WHEN day = -4 THEN cum_mi END), 'mi_d3': max(CASE WHEN day = -3 THEN cum_mi END), 'visits_d15': max(CASE WHEN day = -15 THEN cum_visits END), 'visits_d14': max(CASE WHEN day = -14 THEN cum_visits END), 'visits_d13': max(CASE WHEN day = -13 THEN cum_visits END), 'visits_d12': max(CASE WHEN day = -12 THEN cum_visits END), 'visits_d11': max(CASE WHEN day = -11 THEN cum_visits END), 'visits_d10': max(CASE WHEN day = -10 THEN cum_visits END), 'visits_d9': max(CASE WHEN day = -9 THEN cum_visits END), 'visits_d8': max(CASE WHEN day = -8 THEN cum_visits END), 'visits_d7': max(CASE WHEN day = -7 THEN cum_visits END), 'visits_d6': max(CASE WHEN day = -6 THEN cum_visits END), 'visits_d5': max(CASE WHEN day = -5 THEN cum_visits END), 'visits_d4': max(CASE WHEN day = -4 THEN cum_visits END), 'visits_d3': max(CASE WHEN day = -3 THEN cum_visits END), 'unique_visits_d15': max(CASE WHEN day = -15 THEN cum_unique_visits END), 'unique_visits_d14': max(CASE WHEN day = -14 THEN cum_unique_visits END), 'unique_visits_d13': max(CASE WHEN day = -13 THEN cum_unique_visits END), 'unique_visits_d12': max(CASE WHEN day = -12 THEN cum_unique_visits END), 'unique_visits_d11': max(CASE WHEN day = -11 THEN cum_unique_visits END), 'unique_visits_d10': max(CASE WHEN day = -10 THEN cum_unique_visits END), 'unique_visits_d9': max(CASE WHEN day = -9 THEN cum_unique_visits END), 'unique_visits_d8': max(CASE WHEN day = -8 THEN cum_unique_visits END), 'unique_visits_d7': max(CASE WHEN day = -7 THEN cum_unique_visits END), 'unique_visits_d6': max(CASE WHEN day = -6 THEN cum_unique_visits END), 'unique_visits_d5': max(CASE WHEN day = -5 THEN cum_unique_visits END), 'unique_visits_d4': max(CASE WHEN day = -4 THEN cum_unique_visits END), 'unique_visits_d3': max(CASE WHEN day = -3 THEN cum_unique_visits END)} AS MAP(VARCHAR, BIGINT)) AS series
FROM kpi_daily WHERE day BETWEEN -15 AND -3 GROUP BY auction_id, plate
