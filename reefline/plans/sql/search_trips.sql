-- IN_PROGRESS trips of merchant 3 ranked newest first.
SELECT id, row_number() OVER (ORDER BY id DESC) AS rank, merchant_id, driver_id, vehicle_id,
       origin_point_id, status, tracking_code
FROM trips WHERE merchant_id = 3 AND status = 'IN_PROGRESS'
