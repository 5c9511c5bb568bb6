-- Raw trips projected to their sixteen typed columns.
SELECT trip_id, rider_id, driver_id, city_id, vehicle_id,
       requested_at AT TIME ZONE 'UTC' AS requested_at, pickup_at AT TIME ZONE 'UTC' AS pickup_at,
       dropoff_at AT TIME ZONE 'UTC' AS dropoff_at, status, estimated_fare, actual_fare,
       surge_multiplier, payment_method, is_corporate,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM trips_raw
