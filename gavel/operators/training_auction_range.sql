SELECT auction_id, auction_name, auction_type, auction_date
FROM auctions
WHERE auction_id >= 1219 AND auction_id < 1432 AND auction_id NOT IN (1366, 1370, 1373)
