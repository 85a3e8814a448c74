-- Incidents of OPEN alerts, ranked per alert newest first.
SELECT i.alert_id, 'incident' AS kind, i.id AS item_id,
       row_number() OVER (PARTITION BY i.alert_id ORDER BY i.id DESC) AS rank,
       i.description AS text, i.inserted_at AS "at"
FROM incidents i
WHERE i.alert_id IN (SELECT id FROM alerts WHERE alert_status = 'OPEN')
