-- Completed trips without a successful payment a day after they landed, once both tables have landed past that day.
WITH completed AS (
    SELECT trip_id, MIN(_loaded_at) AS completed_landed_at
    FROM trips_raw WHERE trip_id >= 0 AND status = 'completed' GROUP BY trip_id
), horizon AS (
    SELECT LEAST((SELECT MAX(_loaded_at) FROM trips_raw), (SELECT MAX(_loaded_at) FROM payments_raw)) AS landed
)
SELECT c.trip_id, c.completed_landed_at,
       COUNT(DISTINCT p.payment_id) FILTER (p.payment_status = 'failed') AS failed_attempts
FROM completed c CROSS JOIN horizon h
LEFT JOIN payments_raw p ON p.trip_id = c.trip_id AND p.payment_id >= 0
    AND p._loaded_at <= c.completed_landed_at + INTERVAL 24 HOUR
WHERE c.completed_landed_at + INTERVAL 24 HOUR < h.landed
GROUP BY c.trip_id, c.completed_landed_at
HAVING COUNT(*) FILTER (p.payment_status = 'success') = 0
