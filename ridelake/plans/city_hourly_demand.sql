-- needs: stg_trips
-- Requests, completed trips and mean surge per city and UTC hour.
SELECT city_id, date_trunc('hour', requested_at) AS window_start, COUNT(*) AS requests,
       COUNT(CASE WHEN status = 'completed' THEN 1 END) AS completed,
       AVG(CAST(surge_multiplier AS DOUBLE)) AS avg_surge
FROM stg_trips WHERE requested_at IS NOT NULL
GROUP BY 1, 2
