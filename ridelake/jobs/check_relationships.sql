-- Raw child rows whose key has no parent row.
SELECT 'driver_status_events_raw' AS table_name, 'driver_id' AS column_name, x.driver_id AS missing_key FROM driver_status_events_raw x WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers_raw p WHERE p.driver_id = x.driver_id)
UNION ALL
SELECT 'payments_raw' AS table_name, 'trip_id' AS column_name, x.trip_id AS missing_key FROM payments_raw x WHERE x.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips_raw p WHERE p.trip_id = x.trip_id)
UNION ALL
SELECT 'trips_raw' AS table_name, 'rider_id' AS column_name, x.rider_id AS missing_key FROM trips_raw x WHERE x.rider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM riders_raw p WHERE p.rider_id = x.rider_id)
UNION ALL
SELECT 'trips_raw' AS table_name, 'driver_id' AS column_name, x.driver_id AS missing_key FROM trips_raw x WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers_raw p WHERE p.driver_id = x.driver_id)
UNION ALL
SELECT 'trips_raw' AS table_name, 'city_id' AS column_name, x.city_id AS missing_key FROM trips_raw x WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities_raw p WHERE p.city_id = x.city_id)
