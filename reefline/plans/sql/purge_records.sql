-- CANCELLED trips deleted with their stops unless a stop has an alert.
WITH keys AS (SELECT id AS trip_id FROM trips WHERE status = 'CANCELLED'),
stop_info AS (
  SELECT d.trip_id, count(*) AS n,
         bool_or(d.id IN (SELECT delivery_order_id FROM alerts WHERE delivery_order_id IS NOT NULL)) AS blocked
  FROM delivery_orders d WHERE d.trip_id IN (SELECT trip_id FROM keys) GROUP BY 1)
SELECT k.trip_id,
       CASE WHEN coalesce(s.blocked, false) THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN coalesce(s.blocked, false) THEN 0 ELSE coalesce(s.n, 0) END AS stops_deleted
FROM keys k LEFT JOIN stop_info s ON s.trip_id = k.trip_id
