-- ACTIVE sessions ranked newest first.
SELECT id, row_number() OVER (ORDER BY id DESC) AS rank, device_id, trip_id, status, start_time, end_time
FROM monitoring_sessions WHERE status = 'ACTIVE'
