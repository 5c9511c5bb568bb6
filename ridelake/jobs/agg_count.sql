-- needs: stg_trips
-- Completed trips per driver: rows and non-null fares.
SELECT driver_id, COUNT(*) AS trips, COUNT(actual_fare) AS trips_with_fare
FROM stg_trips WHERE status = 'completed' GROUP BY driver_id
