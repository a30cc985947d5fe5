SELECT lot_id, family, upper(family) AS vehicle_type FROM (SELECT DISTINCT * FROM lots) l
