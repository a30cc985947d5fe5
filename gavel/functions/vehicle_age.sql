SELECT l.lot_id, l.auction_id, l.model_year, CAST(year(a.auction_date) - CASE WHEN regexp_matches(regexp_replace(l.model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A[+-]?[0-9]+\z') THEN try_cast(regexp_replace(l.model_year, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS INTEGER) END AS INTEGER) AS vehicle_age
FROM (SELECT DISTINCT * FROM lots) l LEFT JOIN auctions a ON l.auction_id = a.auction_id
