WITH features AS ({training_features})
SELECT lot_id, coalesce(CASE WHEN isnan(CASE WHEN regexp_matches(regexp_replace(model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z') THEN try_cast(regexp_replace(model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END) OR isinf(CASE WHEN regexp_matches(regexp_replace(model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z') THEN try_cast(regexp_replace(model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_matches(regexp_replace(model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z') THEN try_cast(regexp_replace(model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END END, 0.0) AS model_year, coalesce(CASE WHEN isnan(mileage::DOUBLE) OR isinf(mileage::DOUBLE) THEN NULL ELSE mileage::DOUBLE END, 0.0) AS mileage, coalesce(CASE WHEN isnan(min_price::DOUBLE) OR isinf(min_price::DOUBLE) THEN NULL ELSE min_price::DOUBLE END, 0.0) AS min_price, coalesce(CASE WHEN isnan(fines::DOUBLE) OR isinf(fines::DOUBLE) THEN NULL ELSE fines::DOUBLE END, 0.0) AS fines, coalesce(CASE WHEN isnan(ref_price::DOUBLE) OR isinf(ref_price::DOUBLE) THEN NULL ELSE ref_price::DOUBLE END, 0.0) AS ref_price, coalesce(CASE WHEN isnan(similar_lots::DOUBLE) OR isinf(similar_lots::DOUBLE) THEN NULL ELSE similar_lots::DOUBLE END, 0.0) AS similar_lots, coalesce(CASE WHEN isnan(brand_hhi::DOUBLE) OR isinf(brand_hhi::DOUBLE) THEN NULL ELSE brand_hhi::DOUBLE END, 0.0) AS brand_hhi, coalesce(CASE WHEN isnan(price_band_count::DOUBLE) OR isinf(price_band_count::DOUBLE) THEN NULL ELSE price_band_count::DOUBLE END, 0.0) AS price_band_count, coalesce(CASE WHEN isnan(lots_in_auction::DOUBLE) OR isinf(lots_in_auction::DOUBLE) THEN NULL ELSE lots_in_auction::DOUBLE END, 0.0) AS lots_in_auction, coalesce(CASE WHEN isnan(vehicle_age::DOUBLE) OR isinf(vehicle_age::DOUBLE) THEN NULL ELSE vehicle_age::DOUBLE END, 0.0) AS vehicle_age, coalesce(CASE WHEN isnan(projection::DOUBLE) OR isinf(projection::DOUBLE) THEN NULL ELSE projection::DOUBLE END, 0.0) AS projection, CAST(MAP {'cum_cav': coalesce(CASE WHEN isnan(counters['cum_cav']::DOUBLE) OR isinf(counters['cum_cav']::DOUBLE) THEN NULL ELSE counters['cum_cav']::DOUBLE END, 0.0), 'cum_insp': coalesce(CASE WHEN isnan(counters['cum_insp']::DOUBLE) OR isinf(counters['cum_insp']::DOUBLE) THEN NULL ELSE counters['cum_insp']::DOUBLE END, 0.0), 'cum_mi': coalesce(CASE WHEN isnan(counters['cum_mi']::DOUBLE) OR isinf(counters['cum_mi']::DOUBLE) THEN NULL ELSE counters['cum_mi']::DOUBLE END, 0.0), 'cum_visits': coalesce(CASE WHEN isnan(counters['cum_visits']::DOUBLE) OR isinf(counters['cum_visits']::DOUBLE) THEN NULL ELSE counters['cum_visits']::DOUBLE END, 0.0), 'cum_unique_visits': coalesce(CASE WHEN isnan(counters['cum_unique_visits']::DOUBLE) OR isinf(counters['cum_unique_visits']::DOUBLE) THEN NULL ELSE counters['cum_unique_visits']::DOUBLE END, 0.0), 'cum_bids': coalesce(CASE WHEN isnan(counters['cum_bids']::DOUBLE) OR isinf(counters['cum_bids']::DOUBLE) THEN NULL ELSE counters['cum_bids']::DOUBLE END, 0.0), 'bids_d15': coalesce(CASE WHEN isnan(counters['bids_d15']::DOUBLE) OR isinf(counters['bids_d15']::DOUBLE) THEN NULL ELSE counters['bids_d15']::DOUBLE END, 0.0), 'bids_d14': coalesce(CASE WHEN isnan(counters['bids_d14']::DOUBLE) OR isinf(counters['bids_d14']::DOUBLE) THEN NULL ELSE counters['bids_d14']::DOUBLE END, 0.0), 'bids_d13': coalesce(CASE WHEN isnan(counters['bids_d13']::DOUBLE) OR isinf(counters['bids_d13']::DOUBLE) THEN NULL ELSE counters['bids_d13']::DOUBLE END, 0.0), 'bids_d12': coalesce(CASE WHEN isnan(counters['bids_d12']::DOUBLE) OR isinf(counters['bids_d12']::DOUBLE) THEN NULL ELSE counters['bids_d12']::DOUBLE END, 0.0), 'bids_d11': coalesce(CASE WHEN isnan(counters['bids_d11']::DOUBLE) OR isinf(counters['bids_d11']::DOUBLE) THEN NULL ELSE counters['bids_d11']::DOUBLE END, 0.0), 'bids_d10': coalesce(CASE WHEN isnan(counters['bids_d10']::DOUBLE) OR isinf(counters['bids_d10']::DOUBLE) THEN NULL ELSE counters['bids_d10']::DOUBLE END, 0.0), 'bids_d9': coalesce(CASE WHEN isnan(counters['bids_d9']::DOUBLE) OR isinf(counters['bids_d9']::DOUBLE) THEN NULL ELSE counters['bids_d9']::DOUBLE END, 0.0), 'bids_d8': coalesce(CASE WHEN isnan(counters['bids_d8']::DOUBLE) OR isinf(counters['bids_d8']::DOUBLE) THEN NULL ELSE counters['bids_d8']::DOUBLE END, 0.0), 'bids_d7': coalesce(CASE WHEN isnan(counters['bids_d7']::DOUBLE) OR isinf(counters['bids_d7']::DOUBLE) THEN NULL ELSE counters['bids_d7']::DOUBLE END, 0.0), 'bids_d6': coalesce(CASE WHEN isnan(counters['bids_d6']::DOUBLE) OR isinf(counters['bids_d6']::DOUBLE) THEN NULL ELSE counters['bids_d6']::DOUBLE END, 0.0), 'bids_d5': coalesce(CASE WHEN isnan(counters['bids_d5']::DOUBLE) OR isinf(counters['bids_d5']::DOUBLE) THEN NULL ELSE counters['bids_d5']::DOUBLE END, 0.0), 'bids_d4': coalesce(CASE WHEN isnan(counters['bids_d4']::DOUBLE) OR isinf(counters['bids_d4']::DOUBLE) THEN NULL ELSE counters['bids_d4']::DOUBLE END, 0.0), 'bids_d3': coalesce(CASE WHEN isnan(counters['bids_d3']::DOUBLE) OR isinf(counters['bids_d3']::DOUBLE) THEN NULL ELSE counters['bids_d3']::DOUBLE END, 0.0), 'cav_d15': coalesce(CASE WHEN isnan(counters['cav_d15']::DOUBLE) OR isinf(counters['cav_d15']::DOUBLE) THEN NULL ELSE counters['cav_d15']::DOUBLE END, 0.0), 'cav_d14': coalesce(CASE WHEN isnan(counters['cav_d14']::DOUBLE) OR isinf(counters['cav_d14']::DOUBLE) THEN NULL ELSE counters['cav_d14']::DOUBLE END, 0.0), 'cav_d13': coalesce(CASE WHEN isnan(counters['cav_d13']::DOUBLE) OR isinf(counters['cav_d13']::DOUBLE) THEN NULL ELSE counters['cav_d13']::DOUBLE END, 0.0), 'cav_d12': coalesce(CASE WHEN isnan(counters['cav_d12']::DOUBLE) OR isinf(counters['cav_d12']::DOUBLE) THEN NULL ELSE counters['cav_d12']::DOUBLE END, 0.0), 'cav_d11': coalesce(CASE WHEN isnan(counters['cav_d11']::DOUBLE) OR isinf(counters['cav_d11']::DOUBLE) THEN NULL ELSE counters['cav_d11']::DOUBLE END, 0.0), 'cav_d10': coalesce(CASE WHEN isnan(counters['cav_d10']::DOUBLE) OR isinf(counters['cav_d10']::DOUBLE) THEN NULL ELSE counters['cav_d10']::DOUBLE END, 0.0), 'cav_d9': coalesce(CASE WHEN isnan(counters['cav_d9']::DOUBLE) OR isinf(counters['cav_d9']::DOUBLE) THEN NULL ELSE counters['cav_d9']::DOUBLE END, 0.0), 'cav_d8': coalesce(CASE WHEN isnan(counters['cav_d8']::DOUBLE) OR isinf(counters['cav_d8']::DOUBLE) THEN NULL ELSE counters['cav_d8']::DOUBLE END, 0.0), 'cav_d7': coalesce(CASE WHEN isnan(counters['cav_d7']::DOUBLE) OR isinf(counters['cav_d7']::DOUBLE) THEN NULL ELSE counters['cav_d7']::DOUBLE END, 0.0), 'cav_d6': coalesce(CASE WHEN isnan(counters['cav_d6']::DOUBLE) OR isinf(counters['cav_d6']::DOUBLE) THEN NULL ELSE counters['cav_d6']::DOUBLE END, 0.0), 'cav_d5': coalesce(CASE WHEN isnan(counters['cav_d5']::DOUBLE) OR isinf(counters['cav_d5']::DOUBLE) THEN NULL ELSE counters['cav_d5']::DOUBLE END, 0.0), 'cav_d4': coalesce(CASE WHEN isnan(counters['cav_d4']::DOUBLE) OR isinf(counters['cav_d4']::DOUBLE) THEN NULL ELSE counters['cav_d4']::DOUBLE END, 0.0), 'cav_d3': coalesce(CASE WHEN isnan(counters['cav_d3']::DOUBLE) OR isinf(counters['cav_d3']::DOUBLE) THEN NULL ELSE counters['cav_d3']::DOUBLE END, 0.0), 'insp_d15': coalesce(CASE WHEN isnan(counters['insp_d15']::DOUBLE) OR isinf(counters['insp_d15']::DOUBLE) THEN NULL ELSE counters['insp_d15']::DOUBLE END, 0.0), 'insp_d14': coalesce(CASE WHEN isnan(counters['insp_d14']::DOUBLE) OR isinf(counters['insp_d14']::DOUBLE) THEN NULL ELSE counters['insp_d14']::DOUBLE END, 0.0), 'insp_d13': coalesce(CASE WHEN isnan(counters['insp_d13']::DOUBLE) OR isinf(counters['insp_d13']::DOUBLE) THEN NULL ELSE counters['insp_d13']::DOUBLE END, 0.0), 'insp_d12': coalesce(CASE WHEN isnan(counters['insp_d12']::DOUBLE) OR isinf(counters['insp_d12']::DOUBLE) THEN NULL ELSE counters['insp_d12']::DOUBLE END, 0.0), 'insp_d11': coalesce(CASE WHEN isnan(counters['insp_d11']::DOUBLE) OR isinf(counters['insp_d11']::DOUBLE) THEN NULL ELSE counters['insp_d11']::DOUBLE END, 0.0), 'insp_d10': coalesce(CASE WHEN isnan(counters['insp_d10']::DOUBLE) OR isinf(counters['insp_d10']::DOUBLE) THEN NULL ELSE counters['insp_d10']::DOUBLE END, 0.0), 'insp_d9': coalesce(CASE WHEN isnan(counters['insp_d9']::DOUBLE) OR isinf(counters['insp_d9']::DOUBLE) THEN NULL ELSE counters['insp_d9']::DOUBLE END, 0.0), 'insp_d8': coalesce(CASE WHEN isnan(counters['insp_d8']::DOUBLE) OR isinf(counters['insp_d8']::DOUBLE) THEN NULL ELSE counters['insp_d8']::DOUBLE END, 0.0), 'insp_d7': coalesce(CASE WHEN isnan(counters['insp_d7']::DOUBLE) OR isinf(counters['insp_d7']::DOUBLE) THEN NULL ELSE counters['insp_d7']::DOUBLE END, 0.0), 'insp_d6': coalesce(CASE WHEN isnan(counters['insp_d6']::DOUBLE) OR isinf(counters['insp_d6']::DOUBLE) THEN NULL ELSE counters['insp_d6']::DOUBLE END, 0.0), 'insp_d5': coalesce(CASE WHEN isnan(counters['insp_d5']::DOUBLE) OR isinf(counters['insp_d5']::DOUBLE) THEN NULL ELSE counters['insp_d5']::DOUBLE END, 0.0), 'insp_d4': coalesce(CASE WHEN isnan(counters['insp_d4']::DOUBLE) OR isinf(counters['insp_d4']::DOUBLE) THEN NULL ELSE counters['insp_d4']::DOUBLE END, 0.0), 'insp_d3': coalesce(CASE WHEN isnan(counters['insp_d3']::DOUBLE) OR isinf(counters['insp_d3']::DOUBLE) THEN NULL ELSE counters['insp_d3']::DOUBLE END, 0.0), 'mi_d15': coalesce(CASE WHEN isnan(counters['mi_d15']::DOUBLE) OR isinf(counters['mi_d15']::DOUBLE) THEN NULL ELSE counters['mi_d15']::DOUBLE END, 0.0), 'mi_d14': coalesce(CASE WHEN isnan(counters['mi_d14']::DOUBLE) OR isinf(counters['mi_d14']::DOUBLE) THEN NULL ELSE counters['mi_d14']::DOUBLE END, 0.0), 'mi_d13': coalesce(CASE WHEN isnan(counters['mi_d13']::DOUBLE) OR isinf(counters['mi_d13']::DOUBLE) THEN NULL ELSE counters['mi_d13']::DOUBLE END, 0.0), 'mi_d12': coalesce(CASE WHEN isnan(counters['mi_d12']::DOUBLE) OR isinf(counters['mi_d12']::DOUBLE) THEN NULL ELSE counters['mi_d12']::DOUBLE END, 0.0), 'mi_d11': coalesce(CASE WHEN isnan(counters['mi_d11']::DOUBLE) OR isinf(counters['mi_d11']::DOUBLE) THEN NULL ELSE counters['mi_d11']::DOUBLE END, 0.0), 'mi_d10': coalesce(CASE WHEN isnan(counters['mi_d10']::DOUBLE) OR isinf(counters['mi_d10']::DOUBLE) THEN NULL ELSE counters['mi_d10']::DOUBLE END, 0.0), 'mi_d9': coalesce(CASE WHEN isnan(counters['mi_d9']::DOUBLE) OR isinf(counters['mi_d9']::DOUBLE) THEN NULL ELSE counters['mi_d9']::DOUBLE END, 0.0), 'mi_d8': coalesce(CASE WHEN isnan(counters['mi_d8']::DOUBLE) OR isinf(counters['mi_d8']::DOUBLE) THEN NULL ELSE counters['mi_d8']::DOUBLE END, 0.0), 'mi_d7': coalesce(CASE WHEN isnan(counters['mi_d7']::DOUBLE) OR isinf(counters['mi_d7']::DOUBLE) THEN NULL ELSE counters['mi_d7']::DOUBLE END, 0.0), 'mi_d6': coalesce(CASE WHEN isnan(counters['mi_d6']::DOUBLE) OR isinf(counters['mi_d6']::DOUBLE) THEN NULL ELSE counters['mi_d6']::DOUBLE END, 0.0), 'mi_d5': coalesce(CASE WHEN isnan(counters['mi_d5']::DOUBLE) OR isinf(counters['mi_d5']::DOUBLE) THEN NULL ELSE counters['mi_d5']::DOUBLE END, 0.0), 'mi_d4': coalesce(CASE WHEN isnan(counters['mi_d4']::DOUBLE) OR isinf(counters['mi_d4']::DOUBLE) THEN NULL ELSE counters['mi_d4']::DOUBLE END, 0.0), 'mi_d3': coalesce(CASE WHEN isnan(counters['mi_d3']::DOUBLE) OR isinf(counters['mi_d3']::DOUBLE) THEN NULL ELSE counters['mi_d3']::DOUBLE END, 0.0), 'visits_d15': coalesce(CASE WHEN isnan(counters['visits_d15']::DOUBLE) OR isinf(counters['visits_d15']::DOUBLE) THEN NULL ELSE counters['visits_d15']::DOUBLE END, 0.0), 'visits_d14': coalesce(CASE WHEN isnan(counters['visits_d14']::DOUBLE) OR isinf(counters['visits_d14']::DOUBLE) THEN NULL ELSE counters['visits_d14']::DOUBLE END, 0.0), 'visits_d13': coalesce(CASE WHEN isnan(counters['visits_d13']::DOUBLE) OR isinf(counters['visits_d13']::DOUBLE) THEN NULL ELSE counters['visits_d13']::DOUBLE END, 0.0), 'visits_d12': coalesce(CASE WHEN isnan(counters['visits_d12']::DOUBLE) OR isinf(counters['visits_d12']::DOUBLE) THEN NULL ELSE counters['visits_d12']::DOUBLE END, 0.0), 'visits_d11': coalesce(CASE WHEN isnan(counters['visits_d11']::DOUBLE) OR isinf(counters['visits_d11']::DOUBLE) THEN NULL ELSE counters['visits_d11']::DOUBLE END, 0.0), 'visits_d10': coalesce(CASE WHEN isnan(counters['visits_d10']::DOUBLE) OR isinf(counters['visits_d10']::DOUBLE) THEN NULL ELSE counters['visits_d10']::DOUBLE END, 0.0), 'visits_d9': coalesce(CASE WHEN isnan(counters['visits_d9']::DOUBLE) OR isinf(counters['visits_d9']::DOUBLE) THEN NULL ELSE counters['visits_d9']::DOUBLE END, 0.0), 'visits_d8': coalesce(CASE WHEN isnan(counters['visits_d8']::DOUBLE) OR isinf(counters['visits_d8']::DOUBLE) THEN NULL ELSE counters['visits_d8']::DOUBLE END, 0.0), 'visits_d7': coalesce(CASE WHEN isnan(counters['visits_d7']::DOUBLE) OR isinf(counters['visits_d7']::DOUBLE) THEN NULL ELSE counters['visits_d7']::DOUBLE END, 0.0), 'visits_d6': coalesce(CASE WHEN isnan(counters['visits_d6']::DOUBLE) OR isinf(counters['visits_d6']::DOUBLE) THEN NULL ELSE counters['visits_d6']::DOUBLE END, 0.0), 'visits_d5': coalesce(CASE WHEN isnan(counters['visits_d5']::DOUBLE) OR isinf(counters['visits_d5']::DOUBLE) THEN NULL ELSE counters['visits_d5']::DOUBLE END, 0.0), 'visits_d4': coalesce(CASE WHEN isnan(counters['visits_d4']::DOUBLE) OR isinf(counters['visits_d4']::DOUBLE) THEN NULL ELSE counters['visits_d4']::DOUBLE END, 0.0), 'visits_d3': coalesce(CASE WHEN isnan(counters['visits_d3']::DOUBLE) OR isinf(counters['visits_d3']::DOUBLE) THEN NULL ELSE counters['visits_d3']::DOUBLE END, 0.0), 'unique_visits_d15': coalesce(CASE WHEN isnan(counters['unique_visits_d15']::DOUBLE) OR isinf(counters['unique_visits_d15']::DOUBLE) THEN NULL ELSE counters['unique_visits_d15']::DOUBLE END, 0.0), 'unique_visits_d14': coalesce(CASE WHEN isnan(counters['unique_visits_d14']::DOUBLE) OR isinf(counters['unique_visits_d14']::DOUBLE) THEN NULL ELSE counters['unique_visits_d14']::DOUBLE END, 0.0), 'unique_visits_d13': coalesce(CASE WHEN isnan(counters['unique_visits_d13']::DOUBLE) OR isinf(counters['unique_visits_d13']::DOUBLE) THEN NULL ELSE counters['unique_visits_d13']::DOUBLE END, 0.0), 'unique_visits_d12': coalesce(CASE WHEN isnan(counters['unique_visits_d12']::DOUBLE) OR isinf(counters['unique_visits_d12']::DOUBLE) THEN NULL ELSE counters['unique_visits_d12']::DOUBLE END, 0.0), 'unique_visits_d11': coalesce(CASE WHEN isnan(counters['unique_visits_d11']::DOUBLE) OR isinf(counters['unique_visits_d11']::DOUBLE) THEN NULL ELSE counters['unique_visits_d11']::DOUBLE END, 0.0), 'unique_visits_d10': coalesce(CASE WHEN isnan(counters['unique_visits_d10']::DOUBLE) OR isinf(counters['unique_visits_d10']::DOUBLE) THEN NULL ELSE counters['unique_visits_d10']::DOUBLE END, 0.0), 'unique_visits_d9': coalesce(CASE WHEN isnan(counters['unique_visits_d9']::DOUBLE) OR isinf(counters['unique_visits_d9']::DOUBLE) THEN NULL ELSE counters['unique_visits_d9']::DOUBLE END, 0.0), 'unique_visits_d8': coalesce(CASE WHEN isnan(counters['unique_visits_d8']::DOUBLE) OR isinf(counters['unique_visits_d8']::DOUBLE) THEN NULL ELSE counters['unique_visits_d8']::DOUBLE END, 0.0), 'unique_visits_d7': coalesce(CASE WHEN isnan(counters['unique_visits_d7']::DOUBLE) OR isinf(counters['unique_visits_d7']::DOUBLE) THEN NULL ELSE counters['unique_visits_d7']::DOUBLE END, 0.0), 'unique_visits_d6': coalesce(CASE WHEN isnan(counters['unique_visits_d6']::DOUBLE) OR isinf(counters['unique_visits_d6']::DOUBLE) THEN NULL ELSE counters['unique_visits_d6']::DOUBLE END, 0.0), 'unique_visits_d5': coalesce(CASE WHEN isnan(counters['unique_visits_d5']::DOUBLE) OR isinf(counters['unique_visits_d5']::DOUBLE) THEN NULL ELSE counters['unique_visits_d5']::DOUBLE END, 0.0), 'unique_visits_d4': coalesce(CASE WHEN isnan(counters['unique_visits_d4']::DOUBLE) OR isinf(counters['unique_visits_d4']::DOUBLE) THEN NULL ELSE counters['unique_visits_d4']::DOUBLE END, 0.0), 'unique_visits_d3': coalesce(CASE WHEN isnan(counters['unique_visits_d3']::DOUBLE) OR isinf(counters['unique_visits_d3']::DOUBLE) THEN NULL ELSE counters['unique_visits_d3']::DOUBLE END, 0.0)} AS MAP(VARCHAR, DOUBLE)) AS counters, coalesce(CASE WHEN isnan(bids::DOUBLE) OR isinf(bids::DOUBLE) THEN NULL ELSE bids::DOUBLE END, 0.0) AS bids FROM features
