-- Devices named exactly by an envelope IMEI header.
SELECT id, imei, firmware, online, vehicle_plate, last_seen_at, created_at, updated_at
FROM devices
WHERE imei IN (SELECT header_imei FROM device_messages WHERE header_imei IS NOT NULL)
