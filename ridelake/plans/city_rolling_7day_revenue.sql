-- needs: stg_trips
-- Daily completed fare per city, gaps filled, with a trailing seven-day sum.
SELECT city_id, trip_date, daily_trips, daily_fare,
       CAST(SUM(daily_fare) OVER (PARTITION BY city_id ORDER BY trip_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,9)) AS rolling_7d_fare
FROM (
  SELECT g.city_id, g.trip_date, CAST(COALESCE(d.n, 0) AS BIGINT) AS daily_trips,
         CAST(COALESCE(d.fare, 0) AS DECIMAL(38,9)) AS daily_fare
  FROM (SELECT city_id, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS trip_date
        FROM (SELECT city_id, CAST(requested_at AS DATE) AS day FROM stg_trips
              WHERE status = 'completed' AND city_id IS NOT NULL AND requested_at IS NOT NULL) x
        GROUP BY city_id) g
  LEFT JOIN (SELECT city_id, CAST(requested_at AS DATE) AS day, COUNT(*) AS n, SUM(actual_fare) AS fare
             FROM stg_trips WHERE status = 'completed' AND city_id IS NOT NULL AND requested_at IS NOT NULL
             GROUP BY 1, 2) d ON d.city_id = g.city_id AND d.day = g.trip_date) s
