-- The sixty declared checks on the raw tables: failures per check and pass or fail.
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'cities_raw' AS table_name, 'unique' AS check_name, 'city_id' AS column_name, (SELECT COUNT(*) FROM (SELECT city_id FROM cities_raw WHERE city_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d) AS failures FROM (SELECT 1) one
UNION ALL
SELECT 'cities_raw' AS table_name, 'not_null' AS check_name, 'city_id' AS column_name, COUNT(*) FILTER (WHERE city_id IS NULL) AS failures FROM cities_raw
UNION ALL
SELECT 'cities_raw' AS table_name, 'not_null' AS check_name, 'city_name' AS column_name, COUNT(*) FILTER (WHERE city_name IS NULL) AS failures FROM cities_raw
UNION ALL
SELECT 'cities_raw' AS table_name, 'not_null' AS check_name, 'country' AS column_name, COUNT(*) FILTER (WHERE country IS NULL) AS failures FROM cities_raw
UNION ALL
SELECT 'cities_raw' AS table_name, 'not_null' AS check_name, 'launch_date' AS column_name, COUNT(*) FILTER (WHERE launch_date IS NULL) AS failures FROM cities_raw
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, 'unique' AS check_name, 'event_id' AS column_name, (SELECT COUNT(*) FROM (SELECT event_id FROM driver_status_events_raw WHERE event_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d) AS failures FROM (SELECT 1) one
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, 'not_null' AS check_name, 'event_id' AS column_name, COUNT(*) FILTER (WHERE event_id IS NULL) AS failures FROM driver_status_events_raw
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, 'not_null' AS check_name, 'driver_id' AS column_name, COUNT(*) FILTER (WHERE driver_id IS NULL) AS failures FROM driver_status_events_raw
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, 'not_null' AS check_name, 'status' AS column_name, COUNT(*) FILTER (WHERE status IS NULL) AS failures FROM driver_status_events_raw
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, 'not_null' AS check_name, 'event_timestamp' AS column_name, COUNT(*) FILTER (WHERE event_timestamp IS NULL) AS failures FROM driver_status_events_raw
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, 'accepted_values' AS check_name, 'status' AS column_name, COUNT(DISTINCT status) FILTER (WHERE status NOT IN ('online', 'offline')) AS failures FROM driver_status_events_raw
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, 'relationships' AS check_name, 'driver_id' AS column_name, COUNT(*) AS failures FROM driver_status_events_raw c WHERE c.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers_raw p WHERE p.driver_id = c.driver_id)
UNION ALL
SELECT 'drivers_raw' AS table_name, 'unique' AS check_name, 'driver_id' AS column_name, (SELECT COUNT(*) FROM (SELECT driver_id FROM drivers_raw WHERE driver_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d) AS failures FROM (SELECT 1) one
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'driver_id' AS column_name, COUNT(*) FILTER (WHERE driver_id IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'city_id' AS column_name, COUNT(*) FILTER (WHERE city_id IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'onboarding_date' AS column_name, COUNT(*) FILTER (WHERE onboarding_date IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'driver_status' AS column_name, COUNT(*) FILTER (WHERE driver_status IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'vehicle_id' AS column_name, COUNT(*) FILTER (WHERE vehicle_id IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'rating' AS column_name, COUNT(*) FILTER (WHERE rating IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'not_null' AS check_name, 'updated_at' AS column_name, COUNT(*) FILTER (WHERE updated_at IS NULL) AS failures FROM drivers_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, 'accepted_values' AS check_name, 'driver_status' AS column_name, COUNT(DISTINCT driver_status) FILTER (WHERE driver_status NOT IN ('active', 'suspended', 'inactive')) AS failures FROM drivers_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'unique' AS check_name, 'payment_id' AS column_name, (SELECT COUNT(*) FROM (SELECT payment_id FROM payments_raw WHERE payment_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d) AS failures FROM (SELECT 1) one
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'payment_id' AS column_name, COUNT(*) FILTER (WHERE payment_id IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'trip_id' AS column_name, COUNT(*) FILTER (WHERE trip_id IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'payment_status' AS column_name, COUNT(*) FILTER (WHERE payment_status IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'payment_provider' AS column_name, COUNT(*) FILTER (WHERE payment_provider IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'amount' AS column_name, COUNT(*) FILTER (WHERE amount IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'fee' AS column_name, COUNT(*) FILTER (WHERE fee IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'currency' AS column_name, COUNT(*) FILTER (WHERE currency IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'not_null' AS check_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'accepted_values' AS check_name, 'payment_status' AS column_name, COUNT(DISTINCT payment_status) FILTER (WHERE payment_status NOT IN ('success', 'failed')) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'accepted_values' AS check_name, 'payment_provider' AS column_name, COUNT(DISTINCT payment_provider) FILTER (WHERE payment_provider NOT IN ('stripe', 'paypal')) AS failures FROM payments_raw
UNION ALL
SELECT 'payments_raw' AS table_name, 'relationships' AS check_name, 'trip_id' AS column_name, COUNT(*) AS failures FROM payments_raw c WHERE c.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips_raw p WHERE p.trip_id = c.trip_id)
UNION ALL
SELECT 'riders_raw' AS table_name, 'unique' AS check_name, 'rider_id' AS column_name, (SELECT COUNT(*) FROM (SELECT rider_id FROM riders_raw WHERE rider_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d) AS failures FROM (SELECT 1) one
UNION ALL
SELECT 'riders_raw' AS table_name, 'not_null' AS check_name, 'rider_id' AS column_name, COUNT(*) FILTER (WHERE rider_id IS NULL) AS failures FROM riders_raw
UNION ALL
SELECT 'riders_raw' AS table_name, 'not_null' AS check_name, 'signup_date' AS column_name, COUNT(*) FILTER (WHERE signup_date IS NULL) AS failures FROM riders_raw
UNION ALL
SELECT 'riders_raw' AS table_name, 'not_null' AS check_name, 'country' AS column_name, COUNT(*) FILTER (WHERE country IS NULL) AS failures FROM riders_raw
UNION ALL
SELECT 'riders_raw' AS table_name, 'not_null' AS check_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS failures FROM riders_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'unique' AS check_name, 'trip_id' AS column_name, (SELECT COUNT(*) FROM (SELECT trip_id FROM trips_raw WHERE trip_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) d) AS failures FROM (SELECT 1) one
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'trip_id' AS column_name, COUNT(*) FILTER (WHERE trip_id IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'rider_id' AS column_name, COUNT(*) FILTER (WHERE rider_id IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'driver_id' AS column_name, COUNT(*) FILTER (WHERE driver_id IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'city_id' AS column_name, COUNT(*) FILTER (WHERE city_id IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'vehicle_id' AS column_name, COUNT(*) FILTER (WHERE vehicle_id IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'requested_at' AS column_name, COUNT(*) FILTER (WHERE requested_at IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'pickup_at' AS column_name, COUNT(*) FILTER (WHERE pickup_at IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'dropoff_at' AS column_name, COUNT(*) FILTER (WHERE dropoff_at IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'status' AS column_name, COUNT(*) FILTER (WHERE status IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'estimated_fare' AS column_name, COUNT(*) FILTER (WHERE estimated_fare IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'actual_fare' AS column_name, COUNT(*) FILTER (WHERE actual_fare IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'payment_method' AS column_name, COUNT(*) FILTER (WHERE payment_method IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'is_corporate' AS column_name, COUNT(*) FILTER (WHERE is_corporate IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'not_null' AS check_name, 'updated_at' AS column_name, COUNT(*) FILTER (WHERE updated_at IS NULL) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'accepted_values' AS check_name, 'status' AS column_name, COUNT(DISTINCT status) FILTER (WHERE status NOT IN ('completed', 'cancelled', 'no_show')) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'accepted_values' AS check_name, 'payment_method' AS column_name, COUNT(DISTINCT payment_method) FILTER (WHERE payment_method NOT IN ('card', 'wallet', 'cash')) AS failures FROM trips_raw
UNION ALL
SELECT 'trips_raw' AS table_name, 'relationships' AS check_name, 'rider_id' AS column_name, COUNT(*) AS failures FROM trips_raw c WHERE c.rider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM riders_raw p WHERE p.rider_id = c.rider_id)
UNION ALL
SELECT 'trips_raw' AS table_name, 'relationships' AS check_name, 'driver_id' AS column_name, COUNT(*) AS failures FROM trips_raw c WHERE c.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers_raw p WHERE p.driver_id = c.driver_id)
UNION ALL
SELECT 'trips_raw' AS table_name, 'relationships' AS check_name, 'city_id' AS column_name, COUNT(*) AS failures FROM trips_raw c WHERE c.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities_raw p WHERE p.city_id = c.city_id)
) s
