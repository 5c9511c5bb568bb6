-- needs: stg_trips
-- Staged trips with a NULL in a required column, one row per trip and column.
SELECT trip_id, 'trip_id' AS column_name FROM stg_trips WHERE trip_id IS NULL
UNION ALL
SELECT trip_id, 'rider_id' AS column_name FROM stg_trips WHERE rider_id IS NULL
UNION ALL
SELECT trip_id, 'driver_id' AS column_name FROM stg_trips WHERE driver_id IS NULL
UNION ALL
SELECT trip_id, 'city_id' AS column_name FROM stg_trips WHERE city_id IS NULL
UNION ALL
SELECT trip_id, 'vehicle_id' AS column_name FROM stg_trips WHERE vehicle_id IS NULL
UNION ALL
SELECT trip_id, 'requested_at' AS column_name FROM stg_trips WHERE requested_at IS NULL
UNION ALL
SELECT trip_id, 'pickup_at' AS column_name FROM stg_trips WHERE pickup_at IS NULL
UNION ALL
SELECT trip_id, 'dropoff_at' AS column_name FROM stg_trips WHERE dropoff_at IS NULL
UNION ALL
SELECT trip_id, 'status' AS column_name FROM stg_trips WHERE status IS NULL
UNION ALL
SELECT trip_id, 'estimated_fare' AS column_name FROM stg_trips WHERE estimated_fare IS NULL
UNION ALL
SELECT trip_id, 'actual_fare' AS column_name FROM stg_trips WHERE actual_fare IS NULL
UNION ALL
SELECT trip_id, 'payment_method' AS column_name FROM stg_trips WHERE payment_method IS NULL
UNION ALL
SELECT trip_id, 'is_corporate' AS column_name FROM stg_trips WHERE is_corporate IS NULL
UNION ALL
SELECT trip_id, 'created_at' AS column_name FROM stg_trips WHERE created_at IS NULL
UNION ALL
SELECT trip_id, 'updated_at' AS column_name FROM stg_trips WHERE updated_at IS NULL
