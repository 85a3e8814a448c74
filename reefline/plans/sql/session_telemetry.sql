-- Readings of ACTIVE sessions ranked per session by arrival.
SELECT monitoring_session_id, id AS telemetry_id,
       row_number() OVER (PARTITION BY monitoring_session_id ORDER BY id DESC) AS rank,
       created_at, inserted_at, CAST(temperature AS DOUBLE) AS temperature,
       CAST(humidity AS DOUBLE) AS humidity, CAST(vibration AS DOUBLE) AS vibration
FROM telemetry_data
WHERE monitoring_session_id IN (SELECT id FROM monitoring_sessions WHERE status = 'ACTIVE')
