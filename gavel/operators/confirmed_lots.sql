SELECT DISTINCT lot_id, auction_id, plate, mileage, status
FROM lots
WHERE mileage IS NOT NULL AND status = 'CONFIRMADO'
