-- needs: stg_trips
-- First and last completed request per driver.
SELECT driver_id, MIN(requested_at) AS first_trip_at, MAX(requested_at) AS last_trip_at
FROM stg_trips WHERE status = 'completed' GROUP BY driver_id
