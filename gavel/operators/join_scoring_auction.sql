SELECT l.lot_id, l.auction_id, a.auction_name, a.auction_type, a.auction_date
FROM (SELECT DISTINCT lot_id, auction_id FROM lots) l
LEFT JOIN auctions a ON l.auction_id = a.auction_id
