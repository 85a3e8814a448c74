-- Alert counts by status and by type, with declaration positions.
SELECT 'status' AS dimension, alert_status AS value, count(*) AS count,
       CAST(CASE alert_status WHEN 'OPEN' THEN 1 WHEN 'ACKNOWLEDGED' THEN 2 WHEN 'CLOSED' THEN 3 END AS INTEGER) AS position
FROM alerts GROUP BY alert_status
UNION ALL
SELECT 'type', alert_type, count(*),
       CAST(CASE alert_type WHEN 'TEMPERATURE' THEN 1 WHEN 'HUMIDITY' THEN 2 WHEN 'VIBRATION' THEN 3
                            WHEN 'GEOFENCE' THEN 4 WHEN 'DELAY' THEN 5 WHEN 'DISCONNECTION' THEN 6
                            WHEN 'OTHER' THEN 7 END AS INTEGER)
FROM alerts GROUP BY alert_type
