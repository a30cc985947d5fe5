SELECT auction_id, auction_name, auction_type, auction_date
FROM auctions
WHERE auction_date BETWEEN DATE '2022-01-01' AND DATE '2026-03-31'
