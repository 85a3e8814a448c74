-- Sessions after pause, resume and end requests.
WITH ev AS (
  SELECT DISTINCT ON (seq) * FROM record_changes
  WHERE entity = 'monitoring_session' AND action IN ('pause', 'resume', 'end')),
agg AS (
  SELECT target_id,
         arg_max(CASE action WHEN 'pause' THEN 'PAUSED' WHEN 'resume' THEN 'ACTIVE' ELSE 'ENDED' END, seq) AS st,
         arg_max("at", seq) FILTER (WHERE action = 'end') AS last_end
  FROM ev GROUP BY 1)
SELECT s.id, coalesce(a.st, s.status) AS status, coalesce(a.last_end, s.end_time) AS end_time
FROM monitoring_sessions s LEFT JOIN agg a ON a.target_id = s.id
