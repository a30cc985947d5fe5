SELECT e.lot_id, e.auction_id,
       coalesce(max(p.projection) FILTER (p.published_at < e.auction_date - 1), 0.0) AS known_projection,
       coalesce(max(p.projection), 0.0) AS final_projection
FROM ({eligible_training_lots}) e
LEFT JOIN projection_log p ON p.auction_id = e.auction_id AND p.plate = e.plate
GROUP BY e.lot_id, e.auction_id
