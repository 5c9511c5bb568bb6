-- needs: stg_trips
-- Top three drivers per city and month by completed fare.
SELECT city_id, month_start, driver_id, trips, gross_fare, driver_rank FROM (
  SELECT *, CAST(RANK() OVER (PARTITION BY city_id, month_start ORDER BY gross_fare DESC, trips DESC) AS INTEGER) AS driver_rank
  FROM (SELECT city_id, CAST(date_trunc('month', requested_at) AS DATE) AS month_start, driver_id,
               COUNT(*) AS trips, CAST(COALESCE(SUM(actual_fare), 0) AS DECIMAL(38,9)) AS gross_fare
        FROM stg_trips
        WHERE status = 'completed' AND city_id IS NOT NULL AND driver_id IS NOT NULL AND requested_at IS NOT NULL
        GROUP BY 1, 2, 3) a) r
WHERE driver_rank <= 3
