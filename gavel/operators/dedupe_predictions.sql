SELECT auction_id, plate, lot_id, vehicle_type, brand, model, model_year, fuel, mileage, min_price, color, predicted_bids, cutoff_day, published_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY auction_id, plate, lot_id, cutoff_day
                                 ORDER BY predicted_bids DESC NULLS LAST, published_at DESC) AS rn
    FROM bid_forecasts
) WHERE rn = 1
