-- needs: stg_trips
-- Staged trips plus whole-minute duration and the corporate and extreme-surge flags.
SELECT *,
       (epoch_us(dropoff_at) - epoch_us(pickup_at)) // 60000000 AS trip_duration_minutes,
       CASE WHEN is_corporate THEN 'Y' ELSE 'N' END AS corporate_trip_flag,
       CASE WHEN surge_multiplier > 10 THEN 'Y' ELSE 'N' END AS extreme_surge_flag
FROM stg_trips
