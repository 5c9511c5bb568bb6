-- Every valid-key driver row, audit times as second-precision UTC text.
SELECT driver_id, city_id, onboarding_date, driver_status, vehicle_id, rating,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS updated_at
FROM drivers_raw WHERE driver_id >= 0
