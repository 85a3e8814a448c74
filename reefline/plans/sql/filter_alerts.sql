-- TEMPERATURE alerts ranked newest first.
SELECT id, row_number() OVER (ORDER BY id DESC) AS rank, delivery_order_id, alert_type, alert_status, created_at
FROM alerts WHERE alert_type = 'TEMPERATURE'
