-- Limits in force for each session trip text: first PENDING stop, else first stop, else defaults.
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
