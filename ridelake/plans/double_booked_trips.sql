-- needs: stg_trips
-- Completed trips that overlap another completed trip of the same driver.
WITH rides AS (SELECT * FROM stg_trips WHERE status = 'completed' AND driver_id IS NOT NULL AND pickup_at < dropoff_at)
SELECT a.trip_id, a.driver_id, a.vehicle_id, a.pickup_at, a.dropoff_at, COUNT(*) AS overlapping_trips
FROM rides a JOIN rides b ON a.driver_id = b.driver_id AND a.trip_id <> b.trip_id
     AND a.pickup_at < b.dropoff_at AND b.pickup_at < a.dropoff_at
GROUP BY ALL
