SELECT lot_id, coalesce(fines, 0)::DOUBLE AS fines, coalesce(bids, 0)::BIGINT AS bids FROM (SELECT DISTINCT * FROM lots) l
