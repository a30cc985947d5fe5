SELECT auction_id, plate, max(projection) AS projection FROM projections GROUP BY auction_id, plate
