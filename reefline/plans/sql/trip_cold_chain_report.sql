-- Per trip: stops, readings, breaches by type, first breach time and OPEN alerts.
WITH v AS (
  WITH limits AS (
  WITH flat AS (
    SELECT id, trip_id, sequence_order, status, client_email,
           CASE WHEN (json_type(order_thresholds) = 'OBJECT') THEN (CASE WHEN isfinite((CASE WHEN json_type(order_thresholds, '$.minTemperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.minTemperature') AS DOUBLE) WHEN json_type(order_thresholds, '$.minTemperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.minTemperature'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.minTemperature'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN json_type(order_thresholds, '$.minTemperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.minTemperature') AS DOUBLE) WHEN json_type(order_thresholds, '$.minTemperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.minTemperature'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.minTemperature'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) END AS min_temperature,
           CASE WHEN (json_type(order_thresholds) = 'OBJECT') THEN (CASE WHEN isfinite((CASE WHEN json_type(order_thresholds, '$.maxTemperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.maxTemperature') AS DOUBLE) WHEN json_type(order_thresholds, '$.maxTemperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.maxTemperature'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.maxTemperature'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN json_type(order_thresholds, '$.maxTemperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.maxTemperature') AS DOUBLE) WHEN json_type(order_thresholds, '$.maxTemperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.maxTemperature'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.maxTemperature'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) END AS max_temperature,
           CASE WHEN (json_type(order_thresholds) = 'OBJECT') THEN (CASE WHEN isfinite((CASE WHEN json_type(order_thresholds, '$.minHumidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.minHumidity') AS DOUBLE) WHEN json_type(order_thresholds, '$.minHumidity') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.minHumidity'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.minHumidity'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN json_type(order_thresholds, '$.minHumidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.minHumidity') AS DOUBLE) WHEN json_type(order_thresholds, '$.minHumidity') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.minHumidity'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.minHumidity'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) END AS min_humidity,
           CASE WHEN (json_type(order_thresholds) = 'OBJECT') THEN (CASE WHEN isfinite((CASE WHEN json_type(order_thresholds, '$.maxHumidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.maxHumidity') AS DOUBLE) WHEN json_type(order_thresholds, '$.maxHumidity') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.maxHumidity'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.maxHumidity'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN json_type(order_thresholds, '$.maxHumidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.maxHumidity') AS DOUBLE) WHEN json_type(order_thresholds, '$.maxHumidity') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.maxHumidity'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.maxHumidity'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) END AS max_humidity,
           CASE WHEN (json_type(order_thresholds) = 'OBJECT') THEN (CASE WHEN isfinite((CASE WHEN json_type(order_thresholds, '$.maxVibration') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.maxVibration') AS DOUBLE) WHEN json_type(order_thresholds, '$.maxVibration') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.maxVibration'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.maxVibration'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN json_type(order_thresholds, '$.maxVibration') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(order_thresholds, '$.maxVibration') AS DOUBLE) WHEN json_type(order_thresholds, '$.maxVibration') = 'VARCHAR' AND regexp_full_match(json_extract_string(order_thresholds, '$.maxVibration'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(order_thresholds, '$.maxVibration'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) END AS max_vibration,
           CASE WHEN (json_type(location) = 'OBJECT') AND json_type(location, '$.address') = 'VARCHAR' THEN json_extract_string(location, '$.address') END AS address,
           CASE WHEN (json_type(location) = 'OBJECT') THEN (CASE WHEN isfinite((CASE WHEN json_type(location, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.latitude') AS DOUBLE) WHEN json_type(location, '$.latitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(location, '$.latitude'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(location, '$.latitude'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN json_type(location, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.latitude') AS DOUBLE) WHEN json_type(location, '$.latitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(location, '$.latitude'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(location, '$.latitude'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) END AS latitude,
           CASE WHEN (json_type(location) = 'OBJECT') THEN (CASE WHEN isfinite((CASE WHEN json_type(location, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.longitude') AS DOUBLE) WHEN json_type(location, '$.longitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(location, '$.longitude'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(location, '$.longitude'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN json_type(location, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.longitude') AS DOUBLE) WHEN json_type(location, '$.longitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(location, '$.longitude'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(json_extract_string(location, '$.longitude'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) END AS longitude
    FROM (SELECT * REPLACE (CASE WHEN json_valid(order_thresholds) THEN order_thresholds END AS order_thresholds,
                              CASE WHEN json_valid(location) THEN location END AS location)
          FROM delivery_orders)
    ),
    keys AS (
      SELECT DISTINCT trip_id AS trip_key,
             CASE WHEN regexp_full_match(regexp_replace(trip_id, '^\s+|\s+$', '', 'g'), '[+-]?\d{1,18}')
                  THEN CAST(regexp_replace(trip_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS trip_num
      FROM monitoring_sessions),
    chosen AS (
      SELECT * FROM (
        SELECT f.*, row_number() OVER (PARTITION BY trip_id ORDER BY status <> 'PENDING', sequence_order, id) AS rn
        FROM flat f)
      WHERE rn = 1)
    SELECT k.trip_key, c.id AS delivery_order_id,
           coalesce(c.min_temperature, 2.0) AS min_temperature, coalesce(c.max_temperature, 8.0) AS max_temperature,
           coalesce(c.min_humidity, 20.0) AS min_humidity, coalesce(c.max_humidity, 85.0) AS max_humidity,
           coalesce(c.max_vibration, 5.0) AS max_vibration
    FROM keys k LEFT JOIN chosen c ON c.trip_id = k.trip_num
  ),
  readings AS (
    SELECT t.id AS telemetry_id, t.monitoring_session_id, t.inserted_at,
           CAST(CAST(t.temperature AS VARCHAR) AS DOUBLE) AS temperature,
           CAST(CAST(t.humidity AS VARCHAR) AS DOUBLE) AS humidity,
           CAST(CAST(t.vibration AS VARCHAR) AS DOUBLE) AS vibration, l.*
    FROM telemetry_data t
    JOIN monitoring_sessions s ON s.id = t.monitoring_session_id
    JOIN limits l ON l.trip_key = s.trip_id)
  SELECT telemetry_id, monitoring_session_id, delivery_order_id, 'TEMPERATURE' AS alert_type,
         temperature AS measure,
         CASE WHEN temperature > max_temperature THEN max_temperature ELSE min_temperature END AS limit_value,
         CASE WHEN temperature > max_temperature
              THEN 'Temperature ' || (CASE WHEN temperature = 0 THEN '0' ELSE regexp_replace(CAST(temperature AS VARCHAR), '\.0$', '') END) || '°C above max ' || (CASE WHEN max_temperature = 0 THEN '0' ELSE regexp_replace(CAST(max_temperature AS VARCHAR), '\.0$', '') END) || '°C'
              ELSE 'Temperature ' || (CASE WHEN temperature = 0 THEN '0' ELSE regexp_replace(CAST(temperature AS VARCHAR), '\.0$', '') END) || '°C below min ' || (CASE WHEN min_temperature = 0 THEN '0' ELSE regexp_replace(CAST(min_temperature AS VARCHAR), '\.0$', '') END) || '°C' END AS description
  FROM readings WHERE temperature > max_temperature OR temperature < min_temperature
  UNION ALL
  SELECT telemetry_id, monitoring_session_id, delivery_order_id, 'HUMIDITY', humidity,
         CASE WHEN humidity > max_humidity THEN max_humidity ELSE min_humidity END,
         CASE WHEN humidity > max_humidity
              THEN 'Humidity ' || (CASE WHEN humidity = 0 THEN '0' ELSE regexp_replace(CAST(humidity AS VARCHAR), '\.0$', '') END) || '% above max ' || (CASE WHEN max_humidity = 0 THEN '0' ELSE regexp_replace(CAST(max_humidity AS VARCHAR), '\.0$', '') END) || '%'
              ELSE 'Humidity ' || (CASE WHEN humidity = 0 THEN '0' ELSE regexp_replace(CAST(humidity AS VARCHAR), '\.0$', '') END) || '% below min ' || (CASE WHEN min_humidity = 0 THEN '0' ELSE regexp_replace(CAST(min_humidity AS VARCHAR), '\.0$', '') END) || '%' END
  FROM readings WHERE humidity > max_humidity OR humidity < min_humidity
  UNION ALL
  SELECT telemetry_id, monitoring_session_id, delivery_order_id, 'VIBRATION', vibration, max_vibration,
         'Vibration ' || (CASE WHEN vibration = 0 THEN '0' ELSE regexp_replace(CAST(vibration AS VARCHAR), '\.0$', '') END) || ' above max ' || (CASE WHEN max_vibration = 0 THEN '0' ELSE regexp_replace(CAST(max_vibration AS VARCHAR), '\.0$', '') END)
  FROM readings WHERE vibration > max_vibration
),
sess AS (SELECT id, regexp_replace(trip_id, '^\s+|\s+$', '', 'g') AS trip_text FROM monitoring_sessions),
per_trip AS (
  SELECT s.trip_text, count(t.id) AS readings FROM sess s JOIN telemetry_data t ON t.monitoring_session_id = s.id
  GROUP BY 1),
breaches AS (
  SELECT s.trip_text,
         count(*) FILTER (WHERE v.alert_type = 'TEMPERATURE') AS tb,
         count(*) FILTER (WHERE v.alert_type = 'HUMIDITY') AS hb,
         count(*) FILTER (WHERE v.alert_type = 'VIBRATION') AS vb,
         min(t.inserted_at) AS first_at
  FROM v JOIN telemetry_data t ON t.id = v.telemetry_id JOIN sess s ON s.id = v.monitoring_session_id
  GROUP BY 1),
stop_counts AS (SELECT trip_id, count(*) AS n FROM delivery_orders GROUP BY 1),
open_counts AS (
  SELECT d.trip_id, count(*) AS n FROM alerts a JOIN delivery_orders d ON d.id = a.delivery_order_id
  WHERE a.alert_status = 'OPEN' GROUP BY 1)
SELECT tr.id AS trip_id, tr.status, coalesce(sc.n, 0) AS stops, coalesce(p.readings, 0) AS readings,
       coalesce(b.tb, 0) AS temperature_breaches, coalesce(b.hb, 0) AS humidity_breaches,
       coalesce(b.vb, 0) AS vibration_breaches, b.first_at AS first_breach_at, coalesce(oc.n, 0) AS open_alerts
FROM trips tr
LEFT JOIN stop_counts sc ON sc.trip_id = tr.id
LEFT JOIN per_trip p ON p.trip_text = CAST(tr.id AS VARCHAR)
LEFT JOIN breaches b ON b.trip_text = CAST(tr.id AS VARCHAR)
LEFT JOIN open_counts oc ON oc.trip_id = tr.id
