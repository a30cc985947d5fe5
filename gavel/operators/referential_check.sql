WITH ld AS (SELECT DISTINCT * FROM lots),
listings AS (SELECT DISTINCT auction_id, plate FROM ld WHERE plate IS NOT NULL)
SELECT * FROM (
    SELECT 'lot_unknown_auction' AS "check", count(DISTINCT lot_id)::BIGINT AS rows FROM ld
        WHERE auction_id NOT IN (SELECT auction_id FROM auctions WHERE auction_id IS NOT NULL)
    UNION ALL SELECT 'lot_unknown_fuel', count(DISTINCT lot_id) FROM ld
        WHERE fuel_id IS NOT NULL AND fuel_id NOT IN (SELECT fuel_id FROM fuels)
    UNION ALL SELECT 'lot_unknown_displacement', count(DISTINCT lot_id) FROM ld
        WHERE displacement_id IS NOT NULL AND displacement_id NOT IN (SELECT displacement_id FROM displacements)
    UNION ALL SELECT 'lot_unknown_drivetrain', count(DISTINCT lot_id) FROM ld
        WHERE drivetrain_id IS NOT NULL AND drivetrain_id NOT IN (SELECT drivetrain_id FROM drivetrains)
    UNION ALL SELECT 'lot_unknown_transmission', count(DISTINCT lot_id) FROM ld
        WHERE transmission_id IS NOT NULL AND transmission_id NOT IN (SELECT transmission_id FROM transmissions)
    UNION ALL SELECT 'kpi_listing_without_lot', count(*) FROM (
        SELECT DISTINCT auction_id, plate FROM kpi_daily
        EXCEPT SELECT auction_id, plate FROM listings)
    UNION ALL SELECT 'projection_listing_without_lot', count(*) FROM (
        SELECT DISTINCT auction_id, plate FROM projections
        EXCEPT SELECT auction_id, plate FROM listings)
)
