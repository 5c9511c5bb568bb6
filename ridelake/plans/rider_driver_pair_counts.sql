-- needs: stg_trips
-- Rider and driver pairs sharing five or more completed trips.
SELECT rider_id, driver_id, COUNT(*) AS trips,
       CAST(COALESCE(SUM(actual_fare), 0) AS DECIMAL(38,9)) AS fare,
       MIN(requested_at) AS first_trip_at, MAX(requested_at) AS last_trip_at
FROM stg_trips
WHERE status = 'completed' AND rider_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 5
