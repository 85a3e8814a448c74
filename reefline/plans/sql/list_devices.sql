-- All devices, public columns, ranked newest first.
SELECT id, row_number() OVER (ORDER BY id DESC) AS rank, imei, firmware, online, vehicle_plate, last_seen_at
FROM devices
