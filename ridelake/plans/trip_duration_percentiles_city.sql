-- needs: int_trips
-- Nearest-rank median and 90th percentile of completed durations per city.
SELECT city_id, COUNT(*) AS trips,
       MIN(CASE WHEN cume >= 0.5 * n THEN trip_duration_minutes END) AS p50_minutes,
       MIN(CASE WHEN cume >= 0.9 * n THEN trip_duration_minutes END) AS p90_minutes,
       MIN(trip_duration_minutes) AS min_minutes, MAX(trip_duration_minutes) AS max_minutes
FROM (
  SELECT city_id, trip_duration_minutes,
         COUNT(*) OVER (PARTITION BY city_id ORDER BY trip_duration_minutes
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cume,
         COUNT(*) OVER (PARTITION BY city_id) AS n
  FROM int_trips WHERE status = 'completed' AND trip_duration_minutes IS NOT NULL) s
GROUP BY 1
