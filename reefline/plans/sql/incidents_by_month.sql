-- Monthly incident counts of the newest 12 months, numbered from the oldest month.
WITH monthly AS (
  SELECT date_trunc('month', CAST(timezone('UTC', coalesce(i.created_at, i.inserted_at)) AS DATE)) AS m,
         count(*) FILTER (WHERE a.alert_type = 'TEMPERATURE') AS t,
         count(*) FILTER (WHERE a.alert_type IN ('VIBRATION', 'GEOFENCE')) AS mv,
         count(*) AS total
  FROM incidents i JOIN alerts a ON a.id = i.alert_id
  GROUP BY 1),
numbered AS (SELECT *, row_number() OVER (ORDER BY m) AS id FROM monthly)
SELECT id, strftime(m, '%b') AS month, CAST(year(m) AS INTEGER) AS year,
       CAST(t AS INTEGER) AS temperature_incidents, CAST(mv AS INTEGER) AS movement_incidents,
       CAST(total AS INTEGER) AS total_incidents
FROM numbered ORDER BY m DESC LIMIT 12
