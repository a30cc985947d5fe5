SELECT lot_id, CASE WHEN regexp_matches(plate, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE plate END AS plate, CASE WHEN regexp_matches(family, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE family END AS family, CASE WHEN regexp_matches(brand, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE brand END AS brand, CASE WHEN regexp_matches(model, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE model END AS model, CASE WHEN regexp_matches(model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE model_year END AS model_year,
       CASE WHEN regexp_matches(color, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE color END AS color, CASE WHEN regexp_matches(business_unit, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE business_unit END AS business_unit, CASE WHEN regexp_matches(status, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z') THEN NULL ELSE status END AS status
FROM (SELECT DISTINCT * FROM lots) l
