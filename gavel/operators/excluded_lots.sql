WITH l AS (SELECT DISTINCT lot_id, auction_id, status, mileage FROM lots),
a AS (
    SELECT auction_id,
           coalesce(auction_type = 3 AND strpos(upper(auction_name), 'FICTICIO') = 0 AND strpos(upper(auction_name), 'PRUEBA') = 0, false) AS is_real,
           coalesce(auction_date BETWEEN DATE '2022-01-01' AND DATE '2026-03-31', false) AS in_range
    FROM auctions
)
SELECT lot_id, auction_id, 'status' AS reason FROM l WHERE status IS DISTINCT FROM 'CONFIRMADO'
UNION ALL SELECT lot_id, auction_id, 'mileage' FROM l WHERE mileage IS NULL
UNION ALL SELECT lot_id, auction_id, 'auction_id' FROM l WHERE auction_id < 1219 OR auction_id >= 9999 OR auction_id IN (1366, 1370, 1373)
UNION ALL SELECT lot_id, auction_id, 'auction_unknown' FROM l WHERE auction_id NOT IN (SELECT auction_id FROM auctions)
UNION ALL SELECT lot_id, auction_id, 'auction_kind' FROM l JOIN a USING (auction_id) WHERE NOT is_real
UNION ALL SELECT lot_id, auction_id, 'auction_date' FROM l JOIN a USING (auction_id) WHERE NOT in_range
