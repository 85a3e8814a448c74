-- Online devices ranked newest first.
SELECT id, row_number() OVER (ORDER BY id DESC) AS rank, imei, online, last_seen_at
FROM devices WHERE online
