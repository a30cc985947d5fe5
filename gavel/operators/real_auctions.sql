SELECT auction_id, auction_name, auction_type, auction_date
FROM auctions
WHERE auction_type = 3 AND auction_name IS NOT NULL
  AND strpos(upper(auction_name), 'FICTICIO') = 0 AND strpos(upper(auction_name), 'PRUEBA') = 0
