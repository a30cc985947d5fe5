WITH lots_d AS (SELECT DISTINCT * FROM lots),
auc AS (
    SELECT auction_id, auction_date FROM auctions
    WHERE auction_type = 3 AND auction_name IS NOT NULL
      AND strpos(upper(auction_name), 'FICTICIO') = 0 AND strpos(upper(auction_name), 'PRUEBA') = 0
      AND auction_date BETWEEN DATE '2022-01-01' AND DATE '2026-03-31'
      AND auction_id >= 1219 AND auction_id < 1432 AND auction_id NOT IN (1366, 1370, 1373)
),
elig AS (
    SELECT l.*, a.auction_date FROM lots_d l JOIN auc a ON l.auction_id = a.auction_id
    WHERE l.mileage IS NOT NULL AND l.status = 'CONFIRMADO'
),
typed AS (
    SELECT lot_id, auction_id, plate, upper(family) AS vehicle_type, ref_price FROM elig
),
pairs AS (
    SELECT l.auction_id, l.lot_id, l.plate, o.lot_id AS other_lot_id
    FROM typed l JOIN typed o
      ON l.auction_id = o.auction_id AND l.vehicle_type = o.vehicle_type
     AND o.ref_price BETWEEN l.ref_price * 0.9 AND l.ref_price * 1.1
    WHERE l.ref_price >= 0 AND o.ref_price >= 0
),
band AS (
    SELECT auction_id, plate, count(*) AS price_band_count FROM pairs WHERE plate IS NOT NULL GROUP BY auction_id, plate
),
brands AS (SELECT auction_id, brand, count(*) AS n FROM elig GROUP BY auction_id, brand),
hhi AS (
    SELECT auction_id, sum(n::DOUBLE * n::DOUBLE) / (sum(n::DOUBLE) * sum(n::DOUBLE)) AS brand_hhi
    FROM brands GROUP BY auction_id
),
kpi AS (
    SELECT auction_id, plate,
        max(CASE WHEN day = -2 THEN cum_cav END) AS cum_cav,
        max(CASE WHEN day = -2 THEN cum_insp END) AS cum_insp,
        max(CASE WHEN day = -2 THEN cum_mi END) AS cum_mi,
        max(CASE WHEN day = -2 THEN cum_visits END) AS cum_visits,
        max(CASE WHEN day = -2 THEN cum_unique_visits END) AS cum_unique_visits,
        max(CASE WHEN day = -2 THEN cum_bids END) AS cum_bids,
        max(CASE WHEN day = -15 THEN cum_bids END) AS bids_d15,
        max(CASE WHEN day = -14 THEN cum_bids END) AS bids_d14,
        max(CASE WHEN day = -13 THEN cum_bids END) AS bids_d13,
        max(CASE WHEN day = -12 THEN cum_bids END) AS bids_d12,
        max(CASE WHEN day = -11 THEN cum_bids END) AS bids_d11,
        max(CASE WHEN day = -10 THEN cum_bids END) AS bids_d10,
        max(CASE WHEN day = -9 THEN cum_bids END) AS bids_d9,
        max(CASE WHEN day = -8 THEN cum_bids END) AS bids_d8,
        max(CASE WHEN day = -7 THEN cum_bids END) AS bids_d7,
        max(CASE WHEN day = -6 THEN cum_bids END) AS bids_d6,
        max(CASE WHEN day = -5 THEN cum_bids END) AS bids_d5,
        max(CASE WHEN day = -4 THEN cum_bids END) AS bids_d4,
        max(CASE WHEN day = -3 THEN cum_bids END) AS bids_d3,
        max(CASE WHEN day = -15 THEN cum_cav END) AS cav_d15,
        max(CASE WHEN day = -14 THEN cum_cav END) AS cav_d14,
        max(CASE WHEN day = -13 THEN cum_cav END) AS cav_d13,
        max(CASE WHEN day = -12 THEN cum_cav END) AS cav_d12,
        max(CASE WHEN day = -11 THEN cum_cav END) AS cav_d11,
        max(CASE WHEN day = -10 THEN cum_cav END) AS cav_d10,
        max(CASE WHEN day = -9 THEN cum_cav END) AS cav_d9,
        max(CASE WHEN day = -8 THEN cum_cav END) AS cav_d8,
        max(CASE WHEN day = -7 THEN cum_cav END) AS cav_d7,
        max(CASE WHEN day = -6 THEN cum_cav END) AS cav_d6,
        max(CASE WHEN day = -5 THEN cum_cav END) AS cav_d5,
        max(CASE WHEN day = -4 THEN cum_cav END) AS cav_d4,
        max(CASE WHEN day = -3 THEN cum_cav END) AS cav_d3,
        max(CASE WHEN day = -15 THEN cum_insp END) AS insp_d15,
        max(CASE WHEN day = -14 THEN cum_insp END) AS insp_d14,
        max(CASE WHEN day = -13 THEN cum_insp END) AS insp_d13,
        max(CASE WHEN day = -12 THEN cum_insp END) AS insp_d12,
        max(CASE WHEN day = -11 THEN cum_insp END) AS insp_d11,
        max(CASE WHEN day = -10 THEN cum_insp END) AS insp_d10,
        max(CASE WHEN day = -9 THEN cum_insp END) AS insp_d9,
        max(CASE WHEN day = -8 THEN cum_insp END) AS insp_d8,
        max(CASE WHEN day = -7 THEN cum_insp END) AS insp_d7,
        max(CASE WHEN day = -6 THEN cum_insp END) AS insp_d6,
        max(CASE WHEN day = -5 THEN cum_insp END) AS insp_d5,
        max(CASE WHEN day = -4 THEN cum_insp END) AS insp_d4,
        max(CASE WHEN day = -3 THEN cum_insp END) AS insp_d3,
        max(CASE WHEN day = -15 THEN cum_mi END) AS mi_d15,
        max(CASE WHEN day = -14 THEN cum_mi END) AS mi_d14,
        max(CASE WHEN day = -13 THEN cum_mi END) AS mi_d13,
        max(CASE WHEN day = -12 THEN cum_mi END) AS mi_d12,
        max(CASE WHEN day = -11 THEN cum_mi END) AS mi_d11,
        max(CASE WHEN day = -10 THEN cum_mi END) AS mi_d10,
        max(CASE WHEN day = -9 THEN cum_mi END) AS mi_d9,
        max(CASE WHEN day = -8 THEN cum_mi END) AS mi_d8,
        max(CASE WHEN day = -7 THEN cum_mi END) AS mi_d7,
        max(CASE WHEN day = -6 THEN cum_mi END) AS mi_d6,
        max(CASE WHEN day = -5 THEN cum_mi END) AS mi_d5,
        max(CASE WHEN day = -4 THEN cum_mi END) AS mi_d4,
        max(CASE WHEN day = -3 THEN cum_mi END) AS mi_d3,
        max(CASE WHEN day = -15 THEN cum_visits END) AS visits_d15,
        max(CASE WHEN day = -14 THEN cum_visits END) AS visits_d14,
        max(CASE WHEN day = -13 THEN cum_visits END) AS visits_d13,
        max(CASE WHEN day = -12 THEN cum_visits END) AS visits_d12,
        max(CASE WHEN day = -11 THEN cum_visits END) AS visits_d11,
        max(CASE WHEN day = -10 THEN cum_visits END) AS visits_d10,
        max(CASE WHEN day = -9 THEN cum_visits END) AS visits_d9,
        max(CASE WHEN day = -8 THEN cum_visits END) AS visits_d8,
        max(CASE WHEN day = -7 THEN cum_visits END) AS visits_d7,
        max(CASE WHEN day = -6 THEN cum_visits END) AS visits_d6,
        max(CASE WHEN day = -5 THEN cum_visits END) AS visits_d5,
        max(CASE WHEN day = -4 THEN cum_visits END) AS visits_d4,
        max(CASE WHEN day = -3 THEN cum_visits END) AS visits_d3,
        max(CASE WHEN day = -15 THEN cum_unique_visits END) AS unique_visits_d15,
        max(CASE WHEN day = -14 THEN cum_unique_visits END) AS unique_visits_d14,
        max(CASE WHEN day = -13 THEN cum_unique_visits END) AS unique_visits_d13,
        max(CASE WHEN day = -12 THEN cum_unique_visits END) AS unique_visits_d12,
        max(CASE WHEN day = -11 THEN cum_unique_visits END) AS unique_visits_d11,
        max(CASE WHEN day = -10 THEN cum_unique_visits END) AS unique_visits_d10,
        max(CASE WHEN day = -9 THEN cum_unique_visits END) AS unique_visits_d9,
        max(CASE WHEN day = -8 THEN cum_unique_visits END) AS unique_visits_d8,
        max(CASE WHEN day = -7 THEN cum_unique_visits END) AS unique_visits_d7,
        max(CASE WHEN day = -6 THEN cum_unique_visits END) AS unique_visits_d6,
        max(CASE WHEN day = -5 THEN cum_unique_visits END) AS unique_visits_d5,
        max(CASE WHEN day = -4 THEN cum_unique_visits END) AS unique_visits_d4,
        max(CASE WHEN day = -3 THEN cum_unique_visits END) AS unique_visits_d3
    FROM kpi_daily 
    GROUP BY auction_id, plate
),
snap_days AS (SELECT DISTINCT auction_id, plate FROM kpi_daily WHERE day = -2),
proj AS (SELECT auction_id, plate, max(projection) AS projection FROM projections GROUP BY auction_id, plate),
f AS (
    SELECT e.auction_id, e.plate, e.lot_id, upper(e.family) AS vehicle_type, e.brand, e.model,
           fu.fuel, CASE WHEN starts_with(upper(e.color), 'BLANCO') THEN 'BLANCO' WHEN starts_with(upper(e.color), 'NEGRO') THEN 'NEGRO' WHEN starts_with(upper(e.color), 'GRIS') THEN 'GRIS' WHEN starts_with(upper(e.color), 'PLATA') THEN 'PLATEADO' WHEN starts_with(upper(e.color), 'PLATEADO') THEN 'PLATEADO' WHEN starts_with(upper(e.color), 'ROJO') THEN 'ROJO' WHEN starts_with(upper(e.color), 'AZUL') THEN 'AZUL' WHEN starts_with(upper(e.color), 'VERDE') THEN 'VERDE' WHEN starts_with(upper(e.color), 'AMARILLO') THEN 'AMARILLO' WHEN starts_with(upper(e.color), 'BEIGE') THEN 'BEIGE' WHEN starts_with(upper(e.color), 'CAFE') THEN 'CAFE' ELSE 'OTRO' END AS color, di.displacement, dr.drivetrain, e.business_unit, tr.transmission,
           e.model_year, e.mileage, e.min_price, coalesce(e.fines, 0)::DOUBLE AS fines, e.ref_price,
           count(*) OVER (PARTITION BY e.auction_id, e.brand, e.model) AS similar_lots,
           h.brand_hhi, b.price_band_count,
           count(*) OVER (PARTITION BY e.auction_id) AS lots_in_auction,
           CAST(year(e.auction_date) - CASE WHEN regexp_matches(regexp_replace(e.model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A[+-]?[0-9]+\z') THEN try_cast(regexp_replace(e.model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS INTEGER) END AS INTEGER) AS vehicle_age,
           coalesce(p.projection, 0.0) AS projection,
           k.* EXCLUDE (auction_id, plate),
           coalesce(e.bids, 0)::BIGINT AS bids
    FROM elig e
    LEFT JOIN fuels fu ON e.fuel_id = fu.fuel_id
    LEFT JOIN displacements di ON e.displacement_id = di.displacement_id
    LEFT JOIN drivetrains dr ON e.drivetrain_id = dr.drivetrain_id
    LEFT JOIN transmissions tr ON e.transmission_id = tr.transmission_id
    LEFT JOIN hhi h ON e.auction_id = h.auction_id
    LEFT JOIN band b ON e.auction_id = b.auction_id AND e.plate = b.plate
    LEFT JOIN proj p ON e.auction_id = p.auction_id AND e.plate = p.plate
    LEFT JOIN kpi k ON e.auction_id = k.auction_id AND e.plate = k.plate
),
features AS (
    SELECT f.auction_id, CASE WHEN regexp_matches(f.plate, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.plate END AS plate, f.lot_id,
           CASE WHEN regexp_matches(f.vehicle_type, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.vehicle_type END AS vehicle_type, CASE WHEN regexp_matches(f.brand, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.brand END AS brand, CASE WHEN regexp_matches(f.model, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.model END AS model, CASE WHEN regexp_matches(f.fuel, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.fuel END AS fuel, CASE WHEN regexp_matches(f.color, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.color END AS color,
           CASE WHEN regexp_matches(f.displacement, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.displacement END AS displacement, CASE WHEN regexp_matches(f.drivetrain, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.drivetrain END AS drivetrain, CASE WHEN regexp_matches(f.business_unit, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.business_unit END AS business_unit, CASE WHEN regexp_matches(f.transmission, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.transmission END AS transmission,
           CASE WHEN regexp_matches(f.model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE f.model_year END AS model_year, f.mileage, f.min_price, f.fines, f.ref_price,
           f.similar_lots::BIGINT AS similar_lots, f.brand_hhi, f.price_band_count::BIGINT AS price_band_count,
           f.lots_in_auction::BIGINT AS lots_in_auction, f.vehicle_age, f.projection,
           CAST(MAP {'cum_cav': f.cum_cav, 'cum_insp': f.cum_insp, 'cum_mi': f.cum_mi, 'cum_visits': f.cum_visits, 'cum_unique_visits': f.cum_unique_visits, 'cum_bids': f.cum_bids, 'bids_d15': f.bids_d15, 'bids_d14': f.bids_d14, 'bids_d13': f.bids_d13, 'bids_d12': f.bids_d12, 'bids_d11': f.bids_d11, 'bids_d10': f.bids_d10, 'bids_d9': f.bids_d9, 'bids_d8': f.bids_d8, 'bids_d7': f.bids_d7, 'bids_d6': f.bids_d6, 'bids_d5': f.bids_d5, 'bids_d4': f.bids_d4, 'bids_d3': f.bids_d3, 'cav_d15': f.cav_d15, 'cav_d14': f.cav_d14, 'cav_d13': f.cav_d13, 'cav_d12': f.cav_d12, 'cav_d11': f.cav_d11, 'cav_d10': f.cav_d10, 'cav_d9': f.cav_d9, 'cav_d8': f.cav_d8, 'cav_d7': f.cav_d7, 'cav_d6': f.cav_d6, 'cav_d5': f.cav_d5, 'cav_d4': f.cav_d4, 'cav_d3': f.cav_d3, 'insp_d15': f.insp_d15, 'insp_d14': f.insp_d14, 'insp_d13': f.insp_d13, 'insp_d12': f.insp_d12, 'insp_d11': f.insp_d11, 'insp_d10': f.insp_d10, 'insp_d9': f.insp_d9, 'insp_d8': f.insp_d8, 'insp_d7': f.insp_d7, 'insp_d6': f.insp_d6, 'insp_d5': f.insp_d5, 'insp_d4': f.insp_d4, 'insp_d3': f.insp_d3, 'mi_d15': f.mi_d15, 'mi_d14': f.mi_d14, 'mi_d13': f.mi_d13, 'mi_d12': f.mi_d12, 'mi_d11': f.mi_d11, 'mi_d10': f.mi_d10, 'mi_d9': f.mi_d9, 'mi_d8': f.mi_d8, 'mi_d7': f.mi_d7, 'mi_d6': f.mi_d6, 'mi_d5': f.mi_d5, 'mi_d4': f.mi_d4, 'mi_d3': f.mi_d3, 'visits_d15': f.visits_d15, 'visits_d14': f.visits_d14, 'visits_d13': f.visits_d13, 'visits_d12': f.visits_d12, 'visits_d11': f.visits_d11, 'visits_d10': f.visits_d10, 'visits_d9': f.visits_d9, 'visits_d8': f.visits_d8, 'visits_d7': f.visits_d7, 'visits_d6': f.visits_d6, 'visits_d5': f.visits_d5, 'visits_d4': f.visits_d4, 'visits_d3': f.visits_d3, 'unique_visits_d15': f.unique_visits_d15, 'unique_visits_d14': f.unique_visits_d14, 'unique_visits_d13': f.unique_visits_d13, 'unique_visits_d12': f.unique_visits_d12, 'unique_visits_d11': f.unique_visits_d11, 'unique_visits_d10': f.unique_visits_d10, 'unique_visits_d9': f.unique_visits_d9, 'unique_visits_d8': f.unique_visits_d8, 'unique_visits_d7': f.unique_visits_d7, 'unique_visits_d6': f.unique_visits_d6, 'unique_visits_d5': f.unique_visits_d5, 'unique_visits_d4': f.unique_visits_d4, 'unique_visits_d3': f.unique_visits_d3} AS MAP(VARCHAR, BIGINT)) AS counters, f.bids
    FROM f
),
norm AS (SELECT lot_id, CASE WHEN vehicle_type IS NULL OR regexp_replace(vehicle_type, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(vehicle_type, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS vehicle_type, CASE WHEN brand IS NULL OR regexp_replace(brand, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(brand, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS brand, CASE WHEN model IS NULL OR regexp_replace(model, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(model, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS model, CASE WHEN fuel IS NULL OR regexp_replace(fuel, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(fuel, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS fuel, CASE WHEN color IS NULL OR regexp_replace(color, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(color, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS color, CASE WHEN displacement IS NULL OR regexp_replace(displacement, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(displacement, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS displacement, CASE WHEN drivetrain IS NULL OR regexp_replace(drivetrain, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(drivetrain, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS drivetrain, CASE WHEN business_unit IS NULL OR regexp_replace(business_unit, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(business_unit, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS business_unit, CASE WHEN transmission IS NULL OR regexp_replace(transmission, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'OTRO' ELSE regexp_replace(transmission, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') END AS transmission FROM features),
long AS (UNPIVOT norm ON vehicle_type, brand, model, fuel, color, displacement, drivetrain, business_unit, transmission INTO NAME category VALUE level),
firsts AS (SELECT category, min(level) AS first_level FROM long GROUP BY category)
SELECT l.lot_id, l.category, l.level FROM long l JOIN firsts f ON l.category = f.category
WHERE l.level <> f.first_level
