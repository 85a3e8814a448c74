-- Credential check of decoded envelopes against the device registry.
WITH decoded AS (
WITH src AS (
    SELECT DISTINCT * FROM device_messages WHERE source = 'http'),
  parsed AS (
    SELECT *, CASE WHEN body IS NULL THEN true
                   WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN true ELSE false END AS good,
              CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
    FROM src),
  fields AS (
    SELECT seq, kind, received_at, good, b,
           coalesce(CASE WHEN json_type(b, '$.imei') = 'VARCHAR' THEN nullif(json_extract_string(b, '$.imei'), '') END,
                    nullif(header_imei, '')) AS imei,
           coalesce(nullif(header_secret, ''), json_extract_string(b, '$.deviceSecret')) AS secret,
           CASE WHEN json_type(b, '$.tripId') = 'VARCHAR' THEN nullif(json_extract_string(b, '$.tripId'), '')
                WHEN json_type(b, '$.tripId') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(b, '$.tripId') END AS trip_id,
           nullif(json_extract_string(b, '$.recordedAt'), '') AS time_text,
           json_type(b, '$.readings') AS readings_type
    FROM parsed)
  SELECT seq, kind, received_at, imei, secret, trip_id, TRY_CAST(time_text AS TIMESTAMPTZ) AS recorded_at,
         (CASE WHEN isfinite(TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.temperature') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.temperature') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.temperature') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.temperature') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS temperature,
         (CASE WHEN isfinite(TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.humidity') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.humidity') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.humidity') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.humidity') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS humidity,
         (CASE WHEN isfinite(TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.vibration') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.vibration') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.vibration') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.vibration') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS vibration,
         (CASE WHEN isfinite(TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.latitude') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.latitude') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.latitude') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.latitude') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS latitude,
         (CASE WHEN isfinite(TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.longitude') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.longitude') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(CASE WHEN readings_type = 'OBJECT' THEN json_extract_string(b, '$.readings.longitude') WHEN readings_type = 'ARRAY' THEN NULL ELSE json_extract_string(b, '$.longitude') END, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS longitude,
         CASE WHEN NOT good THEN 'bad_json' WHEN imei IS NULL THEN 'missing_imei'
              WHEN kind = 'telemetry' AND time_text IS NOT NULL AND TRY_CAST(time_text AS TIMESTAMPTZ) IS NULL
              THEN 'bad_time' END AS reason
  FROM fields
)
SELECT d.seq, d.imei, dev.id AS device_id,
       CASE WHEN d.secret IS NULL OR d.secret = '' THEN false
            WHEN dev.id IS NULL OR dev.device_secret IS NULL OR dev.device_secret = '' THEN false
            WHEN d.secret <> dev.device_secret THEN false ELSE true END AS accepted,
       CASE WHEN d.secret IS NULL OR d.secret = '' THEN 'missing_credential'
            WHEN dev.id IS NULL OR dev.device_secret IS NULL OR dev.device_secret = '' THEN 'unknown_device'
            WHEN d.secret <> dev.device_secret THEN 'bad_secret' END AS reason
FROM decoded d LEFT JOIN devices dev ON dev.imei = d.imei
WHERE d.imei IS NOT NULL AND (d.reason IS NULL OR d.reason NOT IN ('bad_json', 'missing_imei'))
