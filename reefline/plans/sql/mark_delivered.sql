-- Stops after delivery requests; a planned arrival survives.
WITH ev AS (
  SELECT DISTINCT ON (seq) * FROM record_changes WHERE entity = 'delivery_order' AND action = 'deliver'),
agg AS (SELECT target_id, arg_min("at", seq) AS first_at, arg_max("at", seq) AS last_at FROM ev GROUP BY 1)
SELECT d.id,
       CASE WHEN a.target_id IS NULL THEN d.status ELSE 'DELIVERED' END AS status,
       CASE WHEN a.target_id IS NULL THEN d.arrival_at ELSE coalesce(d.arrival_at, a.first_at) END AS arrival_at,
       CASE WHEN a.target_id IS NULL THEN d.updated_at ELSE a.last_at END AS updated_at
FROM delivery_orders d LEFT JOIN agg a ON a.target_id = d.id
