-- Raw keys found on more than one row, with their counts.
SELECT 'cities_raw' AS table_name, city_id AS key, COUNT(*) AS rows FROM cities_raw WHERE city_id IS NOT NULL GROUP BY city_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, event_id AS key, COUNT(*) AS rows FROM driver_status_events_raw WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'drivers_raw' AS table_name, driver_id AS key, COUNT(*) AS rows FROM drivers_raw WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'payments_raw' AS table_name, payment_id AS key, COUNT(*) AS rows FROM payments_raw WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'riders_raw' AS table_name, rider_id AS key, COUNT(*) AS rows FROM riders_raw WHERE rider_id IS NOT NULL GROUP BY rider_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'trips_raw' AS table_name, trip_id AS key, COUNT(*) AS rows FROM trips_raw WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1
