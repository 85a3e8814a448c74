-- Trips after folding start, complete, cancel and plan requests in seq order.
WITH ev AS (
  SELECT DISTINCT ON (seq) * FROM record_changes
  WHERE entity = 'trip' AND action IN ('start', 'complete', 'cancel', 'plan')),
agg AS (
  SELECT target_id,
         arg_max(CASE action WHEN 'start' THEN 'IN_PROGRESS' WHEN 'complete' THEN 'COMPLETED'
                             WHEN 'cancel' THEN 'CANCELLED' ELSE 'PLANNED' END, seq) AS st,
         arg_min("at", seq) FILTER (WHERE action = 'start') AS first_start,
         arg_max("at", seq) FILTER (WHERE action = 'complete') AS last_complete,
         arg_max("at", seq) AS last_at
  FROM ev GROUP BY target_id)
SELECT t.id, coalesce(a.st, t.status) AS status, coalesce(t.started_at, a.first_start) AS started_at,
       coalesce(a.last_complete, t.completed_at) AS completed_at, coalesce(a.last_at, t.updated_at) AS updated_at
FROM trips t LEFT JOIN agg a ON a.target_id = t.id
