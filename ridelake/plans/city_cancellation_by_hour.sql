-- needs: stg_trips
-- Cancellation and no-show rates per city, UTC hour of day and surge band.
SELECT city_id, CAST(hour(requested_at) AS INTEGER) AS hour_of_day,
       CASE WHEN surge_multiplier IS NULL THEN 'unknown' WHEN surge_multiplier > 10 THEN 'extreme'
            WHEN surge_multiplier > 1 THEN 'surge' ELSE 'none' END AS surge_band,
       COUNT(*) AS trips, COUNT(*) FILTER (status = 'cancelled') AS cancelled,
       COUNT(*) FILTER (status = 'no_show') AS no_show,
       COUNT(*) FILTER (status = 'cancelled') / COUNT(*) AS cancellation_rate,
       COUNT(*) FILTER (status = 'no_show') / COUNT(*) AS no_show_rate
FROM stg_trips WHERE requested_at IS NOT NULL
GROUP BY 1, 2, 3
