-- Newest 200 alert rows, one per session of the alert's trip, with the latest reading.
WITH latest AS (
  SELECT monitoring_session_id, CAST(temperature AS DOUBLE) AS value, CAST(latitude AS DOUBLE) AS lat,
         CAST(longitude AS DOUBLE) AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY monitoring_session_id
                                     ORDER BY created_at IS NULL DESC, created_at DESC, id DESC) AS rn
        FROM telemetry_data)
  WHERE rn = 1),
stops AS (
  SELECT id, trip_id, CASE WHEN json_valid(loc_json) AND json_type(loc_json) = 'OBJECT' AND json_type(loc_json, '$.address') = 'VARCHAR' THEN json_extract_string(loc_json, '$.address') END AS address
  FROM (SELECT *, CASE WHEN json_valid(location) THEN location END AS loc_json FROM delivery_orders))
SELECT CAST(al.id AS VARCHAR) AS id, s.id AS session_id, coalesce(CAST(t.id AS VARCHAR), '') AS trip_id,
       coalesce(CAST(t.device_id AS VARCHAR), '') AS device_id, coalesce(nullif(v.plate, ''), '—') AS vehicle_plate,
       al.alert_type AS type,
       CASE al.alert_type WHEN 'TEMPERATURE' THEN 'HIGH' WHEN 'DELAY' THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       l.value, al.created_at AS "timestamp", coalesce(l.lat, 0.0) AS latitude, coalesce(l.lon, 0.0) AS longitude,
       coalesce(st.address, '') AS address, al.alert_status = 'CLOSED' AS resolved
FROM alerts al
LEFT JOIN stops st ON st.id = al.delivery_order_id
LEFT JOIN trips t ON t.id = st.trip_id
LEFT JOIN vehicles v ON v.id = t.vehicle_id
LEFT JOIN monitoring_sessions s ON s.trip_id = CAST(t.id AS VARCHAR)
LEFT JOIN latest l ON l.monitoring_session_id = s.id
ORDER BY al.id DESC, s.id DESC NULLS LAST
LIMIT 200
