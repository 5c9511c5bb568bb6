-- Staged trips: earliest created version per trip, ties by updated_at then every other column.
SELECT trip_id, rider_id, driver_id, city_id, vehicle_id,
       requested_at AT TIME ZONE 'UTC' AS requested_at, pickup_at AT TIME ZONE 'UTC' AS pickup_at,
       dropoff_at AT TIME ZONE 'UTC' AS dropoff_at, status, estimated_fare, actual_fare,
       surge_multiplier, payment_method, is_corporate,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY created_at ASC NULLS FIRST,
            updated_at ASC NULLS FIRST, rider_id ASC NULLS FIRST, driver_id ASC NULLS FIRST,
            city_id ASC NULLS FIRST, vehicle_id ASC NULLS FIRST, requested_at ASC NULLS FIRST,
            pickup_at ASC NULLS FIRST, dropoff_at ASC NULLS FIRST, status ASC NULLS FIRST,
            estimated_fare ASC NULLS FIRST, actual_fare ASC NULLS FIRST,
            surge_multiplier ASC NULLS FIRST, payment_method ASC NULLS FIRST,
            is_corporate ASC NULLS FIRST) AS rn
  FROM trips_raw WHERE trip_id >= 0) s
WHERE rn = 1
