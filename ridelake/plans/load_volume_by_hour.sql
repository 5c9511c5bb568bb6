-- Rows and distinct keys landed per raw table and UTC load hour.
SELECT 'cities_raw' AS table_name, date_trunc('hour', _loaded_at AT TIME ZONE 'UTC') AS load_hour, COUNT(*) AS row_count, COUNT(DISTINCT city_id) AS distinct_keys FROM cities_raw GROUP BY 2
UNION ALL
SELECT 'drivers_raw' AS table_name, date_trunc('hour', _loaded_at AT TIME ZONE 'UTC') AS load_hour, COUNT(*) AS row_count, COUNT(DISTINCT driver_id) AS distinct_keys FROM drivers_raw GROUP BY 2
UNION ALL
SELECT 'riders_raw' AS table_name, date_trunc('hour', _loaded_at AT TIME ZONE 'UTC') AS load_hour, COUNT(*) AS row_count, COUNT(DISTINCT rider_id) AS distinct_keys FROM riders_raw GROUP BY 2
UNION ALL
SELECT 'trips_raw' AS table_name, date_trunc('hour', _loaded_at AT TIME ZONE 'UTC') AS load_hour, COUNT(*) AS row_count, COUNT(DISTINCT trip_id) AS distinct_keys FROM trips_raw GROUP BY 2
UNION ALL
SELECT 'payments_raw' AS table_name, date_trunc('hour', _loaded_at AT TIME ZONE 'UTC') AS load_hour, COUNT(*) AS row_count, COUNT(DISTINCT payment_id) AS distinct_keys FROM payments_raw GROUP BY 2
UNION ALL
SELECT 'driver_status_events_raw' AS table_name, date_trunc('hour', _loaded_at AT TIME ZONE 'UTC') AS load_hour, COUNT(*) AS row_count, COUNT(DISTINCT event_id) AS distinct_keys FROM driver_status_events_raw GROUP BY 2
