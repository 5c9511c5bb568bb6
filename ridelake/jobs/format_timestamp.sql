-- needs: stg_drivers
-- Driver audit times as second-precision UTC text.
SELECT driver_id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM stg_drivers
