-- Type-2 driver history left by daily 01:00 UTC snapshot runs: a run's pick per driver is
-- the row with the latest updated_at text among rows loaded before it; a version opens at
-- each run whose pick is strictly later than every earlier pick.
SELECT driver_id, city_id, onboarding_date, driver_status, vehicle_id, rating, created_at, updated_at,
       md5(CAST(driver_id AS VARCHAR) || '|' || updated_at) AS scd_id,
       CAST(updated_at AS TIMESTAMP) AS scd_updated_at,
       CAST(updated_at AS TIMESTAMP) AS valid_from,
       COALESCE(LEAD(CAST(updated_at AS TIMESTAMP)) OVER (PARTITION BY driver_id ORDER BY updated_at),
                TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM (
  SELECT * FROM (
    SELECT *, MAX(updated_at) OVER (PARTITION BY driver_id ORDER BY run_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id, run_at ORDER BY updated_at DESC,
                  city_id ASC NULLS FIRST, onboarding_date ASC NULLS FIRST, driver_status ASC NULLS FIRST,
                  vehicle_id ASC NULLS FIRST, rating ASC NULLS FIRST, created_at ASC NULLS FIRST) AS rn
        FROM (
          SELECT driver_id, city_id, onboarding_date, driver_status, vehicle_id, rating,
                 strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at,
                 strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS updated_at,
                 date_trunc('day', (_loaded_at AT TIME ZONE 'UTC') - INTERVAL 1 HOUR) + INTERVAL 25 HOUR AS run_at
          FROM drivers_raw WHERE driver_id >= 0 AND updated_at IS NOT NULL) e) r
      WHERE rn = 1) picks) o
  WHERE seen IS NULL OR updated_at > seen) v
