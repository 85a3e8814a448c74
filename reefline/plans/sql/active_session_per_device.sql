-- Highest-id ACTIVE session per device text.
SELECT device_id, max(id) AS session_id, arg_max(trip_id, id) AS trip_id, count(*) AS active_count
FROM monitoring_sessions
WHERE status = 'ACTIVE'
GROUP BY device_id
