-- AVAILABLE vehicles ranked newest first.
SELECT id, row_number() OVER (ORDER BY id DESC) AS rank, plate, type, status, odometer_km
FROM vehicles WHERE status = 'AVAILABLE'
