-- Highest-id session of each trip text, any status.
SELECT trip_id, max(id) AS session_id, arg_max(device_id, id) AS device_id,
       arg_max(status, id) AS status, count(*) AS sessions
FROM monitoring_sessions
GROUP BY trip_id
