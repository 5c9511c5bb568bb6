-- Staged drivers: earliest created version per driver, ties by updated_at then the rest.
SELECT driver_id, city_id, onboarding_date, driver_status, vehicle_id, rating,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY created_at ASC NULLS FIRST,
            updated_at ASC NULLS FIRST, city_id ASC NULLS FIRST, onboarding_date ASC NULLS FIRST,
            driver_status ASC NULLS FIRST, vehicle_id ASC NULLS FIRST, rating ASC NULLS FIRST) AS rn
  FROM drivers_raw WHERE driver_id >= 0) s
WHERE rn = 1
