-- Broker readings placed under the newest ACTIVE session of the IMEI, else of the device id.
WITH src AS (SELECT DISTINCT * FROM device_messages WHERE source = 'mqtt'),
parsed AS (
  SELECT seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM src),
keyed AS (
  SELECT seq, b,
         CASE WHEN json_type(b, '$.imei') = 'VARCHAR' THEN nullif(json_extract_string(b, '$.imei'), '') END AS imei,
         CASE WHEN b IS NULL THEN 'bad_json'
              WHEN (CASE WHEN json_type(b, '$.imei') = 'VARCHAR' THEN nullif(json_extract_string(b, '$.imei'), '') END) IS NULL
              THEN 'missing_imei' END AS reason
  FROM parsed),
active AS (SELECT device_id, max(id) AS sid FROM monitoring_sessions WHERE status = 'ACTIVE' GROUP BY device_id),
placed AS (
  SELECT k.*, coalesce(a1.sid, a2.sid) AS sid
  FROM keyed k
  LEFT JOIN active a1 ON a1.device_id = k.imei
  LEFT JOIN devices d ON d.imei = k.imei
  LEFT JOIN active a2 ON a2.device_id = CAST(d.id AS VARCHAR))
SELECT p.seq, CASE WHEN p.reason IS NULL AND p.sid IS NOT NULL THEN 'stored' ELSE 'rejected' END AS outcome,
       coalesce(p.reason, CASE WHEN p.sid IS NULL THEN 'no_session' END) AS reason, p.imei,
       CASE WHEN p.reason IS NULL THEN p.sid END AS monitoring_session_id,
       (CASE WHEN isfinite(TRY_CAST(regexp_extract(json_extract_string(p.b, '$.temperature'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(json_extract_string(p.b, '$.temperature'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS temperature,
       (CASE WHEN isfinite(TRY_CAST(regexp_extract(json_extract_string(p.b, '$.humidity'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(json_extract_string(p.b, '$.humidity'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS humidity,
       (CASE WHEN isfinite(TRY_CAST(regexp_extract(json_extract_string(p.b, '$.vibration'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(json_extract_string(p.b, '$.vibration'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS vibration,
       (CASE WHEN isfinite(TRY_CAST(regexp_extract(json_extract_string(p.b, '$.latitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(json_extract_string(p.b, '$.latitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS latitude,
       (CASE WHEN isfinite(TRY_CAST(regexp_extract(json_extract_string(p.b, '$.longitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(json_extract_string(p.b, '$.longitude'), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END) AS longitude
FROM placed p
