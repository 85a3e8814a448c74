-- Devices offline, never timed, or with no reading in the 15 minutes before as_of.
WITH per_session AS (
  SELECT monitoring_session_id, max(created_at) AS last_at FROM telemetry_data GROUP BY 1),
links AS (
  SELECT DISTINCT d.id AS device_id, s.id AS session_id
  FROM devices d JOIN monitoring_sessions s
    ON s.device_id = d.imei OR s.device_id = CAST(d.id AS VARCHAR)),
per_device AS (
  SELECT l.device_id, max(p.last_at) AS last_reading_at
  FROM links l JOIN per_session p ON p.monitoring_session_id = l.session_id GROUP BY 1)
SELECT d.id AS device_id, d.imei, d.online, p.last_reading_at
FROM devices d LEFT JOIN per_device p ON p.device_id = d.id
WHERE NOT d.online OR p.last_reading_at IS NULL
   OR p.last_reading_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 15 MINUTE
