-- Online devices never seen or seen before as_of minus 90 seconds.
SELECT id, imei, last_seen_at
FROM devices
WHERE online AND (last_seen_at IS NULL
                  OR last_seen_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 SECOND)
