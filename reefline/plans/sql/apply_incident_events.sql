-- Incidents with the last acknowledgement and closure times.
WITH ev AS (
  SELECT DISTINCT ON (seq) * FROM record_changes
  WHERE entity = 'incident' AND action IN ('acknowledge', 'close')),
agg AS (
  SELECT target_id,
         arg_max("at", seq) FILTER (WHERE action = 'acknowledge') AS ack,
         arg_max("at", seq) FILTER (WHERE action = 'close') AS cls,
         arg_max("at", seq) AS last_at
  FROM ev GROUP BY 1)
SELECT i.id, i.alert_id, coalesce(a.ack, i.acknowledged_at) AS acknowledged_at,
       coalesce(a.cls, i.closed_at) AS closed_at, coalesce(a.last_at, i.updated_at) AS updated_at
FROM incidents i LEFT JOIN agg a ON a.target_id = i.id
