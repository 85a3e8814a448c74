-- Newest 100 trip rows: one per trip and distinct decoded first-stop location.
WITH first_stops AS (
  SELECT id AS stop_id, trip_id, CASE WHEN json_valid(loc_json) AND json_type(loc_json) = 'OBJECT' AND json_type(loc_json, '$.address') = 'VARCHAR' THEN json_extract_string(loc_json, '$.address') END AS address, CASE WHEN json_valid(loc_json) AND json_type(loc_json) = 'OBJECT' THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract(json_extract_string(loc_json, '$.latitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(json_extract_string(loc_json, '$.latitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) END AS lat, CASE WHEN json_valid(loc_json) AND json_type(loc_json) = 'OBJECT' THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract(json_extract_string(loc_json, '$.longitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(json_extract_string(loc_json, '$.longitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) END AS lon
  FROM (SELECT *, CASE WHEN json_valid(location) THEN location END AS loc_json FROM delivery_orders)
  WHERE sequence_order = 1),
dest AS (
  SELECT f.trip_id, f.address, f.lat, f.lon,
         list_sort(list_distinct(list(al.alert_type) FILTER (WHERE al.alert_type IS NOT NULL))) AS alerts
  FROM first_stops f LEFT JOIN alerts al ON al.delivery_order_id = f.stop_id
  GROUP BY f.trip_id, f.address, f.lat, f.lon),
rows AS (
  SELECT CAST(t.id AS VARCHAR) AS id, t.status, coalesce(t.started_at, t.created_at) AS start_date,
         coalesce(t.completed_at, t.created_at) AS end_date,
         coalesce(nullif(o.name, ''), '—') AS origin, coalesce(nullif(d.address, ''), '—') AS destination,
         coalesce(nullif(v.plate, ''), '—') AS vehicle_plate, coalesce(nullif(u.email, ''), '—') AS driver_name,
         coalesce(v.type, 'General') AS cargo_type, coalesce(CAST(v.odometer_km AS DOUBLE), 0.0) AS distance,
         coalesce(d.alerts, []) AS alerts, t.id AS tid, d.address AS addr
  FROM trips t
  LEFT JOIN dest d ON d.trip_id = t.id
  LEFT JOIN origin_points o ON o.id = t.origin_point_id
  LEFT JOIN vehicles v ON v.id = t.vehicle_id
  LEFT JOIN users u ON u.id = t.driver_id)
SELECT id, status, start_date, end_date, origin, destination, vehicle_plate, driver_name, cargo_type, distance, alerts
FROM rows ORDER BY tid DESC, addr ASC NULLS FIRST LIMIT 100
