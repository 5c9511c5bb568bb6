-- needs: stg_trips
-- Surge profile per city and UTC hour of day.
SELECT city_id, CAST(hour(requested_at) AS INTEGER) AS hour_of_day, COUNT(*) AS trips,
       AVG(CAST(surge_multiplier AS DOUBLE)) AS avg_surge,
       AVG(CASE WHEN surge_multiplier > 1 THEN 1.0 ELSE 0.0 END) AS surged_share,
       COUNT(CASE WHEN surge_multiplier > 10 THEN 1 END) AS extreme_trips
FROM stg_trips WHERE requested_at IS NOT NULL AND surge_multiplier IS NOT NULL
GROUP BY 1, 2
