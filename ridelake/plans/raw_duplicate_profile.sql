-- Per raw table counts of rows, keys, bad keys, repeated keys and exact duplicate rows.
SELECT 'cities_raw' AS table_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE city_id IS NULL) AS null_keys, COUNT(*) FILTER (WHERE city_id < 0) AS negative_keys, COUNT(DISTINCT city_id) AS distinct_keys, (SELECT COUNT(*) FROM (SELECT city_id FROM cities_raw WHERE city_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) r) AS repeated_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cities_raw) d) AS exact_duplicate_rows FROM cities_raw
UNION ALL
SELECT 'drivers_raw' AS table_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE driver_id IS NULL) AS null_keys, COUNT(*) FILTER (WHERE driver_id < 0) AS negative_keys, COUNT(DISTINCT driver_id) AS distinct_keys, (SELECT COUNT(*) FROM (SELECT driver_id FROM drivers_raw WHERE driver_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) r) AS repeated_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM drivers_raw) d) AS exact_duplicate_rows FROM drivers_raw
UNION ALL
SELECT 'riders_raw' AS table_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE rider_id IS NULL) AS null_keys, COUNT(*) FILTER (WHERE rider_id < 0) AS negative_keys, COUNT(DISTINCT rider_id) AS distinct_keys, (SELECT COUNT(*) FROM (SELECT rider_id FROM riders_raw WHERE rider_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) r) AS repeated_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM riders_raw) d) AS exact_duplicate_rows FROM riders_raw
UNION ALL
SELECT 'trips_raw' AS table_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE trip_id IS NULL) AS null_keys, COUNT(*) FILTER (WHERE trip_id < 0) AS negative_keys, COUNT(DISTINCT trip_id) AS distinct_keys, (SELECT COUNT(*) FROM (SELECT trip_id FROM trips_raw WHERE trip_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) r) AS repeated_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trips_raw) d) AS exact_duplicate_rows FROM trips_raw
UNION ALL
SELECT 'payments_raw' AS table_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE payment_id IS NULL) AS null_keys, COUNT(*) FILTER (WHERE payment_id < 0) AS negative_keys, COUNT(DISTINCT payment_id) AS distinct_keys, (SELECT COUNT(*) FROM (SELECT payment_id FROM payments_raw WHERE payment_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) r) AS repeated_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments_raw) d) AS exact_duplicate_rows FROM payments_raw
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE event_id IS NULL) AS null_keys, COUNT(*) FILTER (WHERE event_id < 0) AS negative_keys, COUNT(DISTINCT event_id) AS distinct_keys, (SELECT COUNT(*) FROM (SELECT event_id FROM driver_status_events_raw WHERE event_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) r) AS repeated_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM driver_status_events_raw) d) AS exact_duplicate_rows FROM driver_status_events_raw
