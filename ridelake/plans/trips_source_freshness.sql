-- Age of the newest trip update at 2026-01-15 00:00 UTC against one and two hours.
SELECT m AS max_loaded_at, TIMESTAMP '2026-01-15 00:00:00' AS as_of,
       (epoch_us(TIMESTAMP '2026-01-15 00:00:00') - epoch_us(m)) // 1000000 AS age_seconds,
       CASE WHEN m IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-15 00:00:00') - epoch_us(m) > 7200000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-15 00:00:00') - epoch_us(m) > 3600000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT MAX(updated_at) AT TIME ZONE 'UTC' AS m FROM trips_raw) s
