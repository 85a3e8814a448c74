-- Newest OPEN alert per (stop, type); a null stop is a key of its own.
SELECT delivery_order_id, alert_type, max(id) AS alert_id, count(*) AS open_count
FROM alerts
WHERE alert_status = 'OPEN'
GROUP BY delivery_order_id, alert_type
