SELECT l.lot_id, fu.fuel, di.displacement, dr.drivetrain, tr.transmission
FROM (SELECT DISTINCT lot_id, fuel_id, displacement_id, drivetrain_id, transmission_id FROM lots) l
LEFT JOIN fuels fu ON l.fuel_id = fu.fuel_id
LEFT JOIN displacements di ON l.displacement_id = di.displacement_id
LEFT JOIN drivetrains dr ON l.drivetrain_id = dr.drivetrain_id
LEFT JOIN transmissions tr ON l.transmission_id = tr.transmission_id
