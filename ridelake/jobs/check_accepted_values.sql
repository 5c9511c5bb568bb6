-- Raw values outside each declared list, with their counts.
SELECT 'driver_status_events_raw' AS table_name, 'status' AS column_name, status AS value, COUNT(*) AS rows FROM driver_status_events_raw WHERE status IS NOT NULL AND status NOT IN ('online', 'offline') GROUP BY status
UNION ALL
SELECT 'drivers_raw' AS table_name, 'driver_status' AS column_name, driver_status AS value, COUNT(*) AS rows FROM drivers_raw WHERE driver_status IS NOT NULL AND driver_status NOT IN ('active', 'suspended', 'inactive') GROUP BY driver_status
UNION ALL
SELECT 'payments_raw' AS table_name, 'payment_status' AS column_name, payment_status AS value, COUNT(*) AS rows FROM payments_raw WHERE payment_status IS NOT NULL AND payment_status NOT IN ('success', 'failed') GROUP BY payment_status
UNION ALL
SELECT 'payments_raw' AS table_name, 'payment_provider' AS column_name, payment_provider AS value, COUNT(*) AS rows FROM payments_raw WHERE payment_provider IS NOT NULL AND payment_provider NOT IN ('stripe', 'paypal') GROUP BY payment_provider
UNION ALL
SELECT 'trips_raw' AS table_name, 'status' AS column_name, status AS value, COUNT(*) AS rows FROM trips_raw WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'no_show') GROUP BY status
UNION ALL
SELECT 'trips_raw' AS table_name, 'payment_method' AS column_name, payment_method AS value, COUNT(*) AS rows FROM trips_raw WHERE payment_method IS NOT NULL AND payment_method NOT IN ('card', 'wallet', 'cash') GROUP BY payment_method
