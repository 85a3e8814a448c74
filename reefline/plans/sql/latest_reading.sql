-- Newest reading per session; an untimed reading outranks timed ones, ties by id.
SELECT monitoring_session_id, id AS telemetry_id, created_at,
       CAST(temperature AS DOUBLE) AS temperature, CAST(latitude AS DOUBLE) AS latitude,
       CAST(longitude AS DOUBLE) AS longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY monitoring_session_id
                               ORDER BY created_at IS NULL DESC, created_at DESC, id DESC) AS rn
  FROM telemetry_data)
WHERE rn = 1
