-- Rows landed per raw table and the latest load time.
SELECT 'cities_raw' AS table_name, COUNT(*) AS rows_landed, MAX(_loaded_at) AT TIME ZONE 'UTC' AS max_loaded_at FROM cities_raw
UNION ALL SELECT 'drivers_raw', COUNT(*), MAX(_loaded_at) AT TIME ZONE 'UTC' FROM drivers_raw
UNION ALL SELECT 'riders_raw', COUNT(*), MAX(_loaded_at) AT TIME ZONE 'UTC' FROM riders_raw
UNION ALL SELECT 'trips_raw', COUNT(*), MAX(_loaded_at) AT TIME ZONE 'UTC' FROM trips_raw
UNION ALL SELECT 'payments_raw', COUNT(*), MAX(_loaded_at) AT TIME ZONE 'UTC' FROM payments_raw
UNION ALL SELECT 'driver_status_events_raw', COUNT(*), MAX(_loaded_at) AT TIME ZONE 'UTC' FROM driver_status_events_raw
