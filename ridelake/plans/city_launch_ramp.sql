-- needs: dim_cities, stg_trips
-- Completed trips in each city's first four weeks after launch.
SELECT c.city_id, c.city_name, w.week, CAST(COALESCE(t.trips, 0) AS BIGINT) AS trips,
       CAST(COALESCE(t.fare, 0) AS DECIMAL(38,9)) AS gross_fare
FROM dim_cities c
CROSS JOIN (SELECT CAST(range AS INTEGER) AS week FROM range(4)) w
LEFT JOIN (
  SELECT t.city_id, CAST(floor(date_diff('day', c.launch_date, CAST(t.requested_at AS DATE)) / 7) AS INTEGER) AS week,
         COUNT(*) AS trips, SUM(t.actual_fare) AS fare
  FROM stg_trips t JOIN dim_cities c ON c.city_id = t.city_id
  WHERE t.status = 'completed' AND t.requested_at IS NOT NULL AND c.launch_date IS NOT NULL
  GROUP BY 1, 2) t ON t.city_id = c.city_id AND t.week = w.week
WHERE c.launch_date IS NOT NULL
