-- Trips per status; declared statuses numbered in declaration order.
SELECT status,
       CAST(count(*) AS INTEGER) AS count,
       CAST(CASE status WHEN 'PLANNED' THEN 1 WHEN 'IN_PROGRESS' THEN 2
                        WHEN 'COMPLETED' THEN 3 WHEN 'CANCELLED' THEN 4 END AS INTEGER) AS position
FROM trips
GROUP BY status
