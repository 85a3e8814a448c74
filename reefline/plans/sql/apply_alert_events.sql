-- Alerts after acknowledge and close requests, with release flags.
WITH ev AS (
  SELECT DISTINCT ON (seq) * FROM record_changes
  WHERE entity = 'alert' AND action IN ('acknowledge', 'close')),
agg AS (
  SELECT target_id, arg_max(CASE action WHEN 'acknowledge' THEN 'ACKNOWLEDGED' ELSE 'CLOSED' END, seq) AS st,
         arg_max("at", seq) AS last_at
  FROM ev GROUP BY 1)
SELECT a.id, a.delivery_order_id, a.alert_type, coalesce(g.st, a.alert_status) AS alert_status,
       coalesce(g.last_at, a.updated_at) AS updated_at,
       (a.alert_status = 'OPEN' AND g.target_id IS NOT NULL) AS released
FROM alerts a LEFT JOIN agg g ON g.target_id = a.id
