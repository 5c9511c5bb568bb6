-- needs: stg_trips
-- Share of completed fare earned on surged trips per city and month.
SELECT city_id, month_start, gross_fare, surged_fare,
       CASE WHEN gross_fare <> 0 THEN CAST(surged_fare AS DOUBLE) / CAST(gross_fare AS DOUBLE) END AS surged_share
FROM (
  SELECT city_id, CAST(date_trunc('month', requested_at) AS DATE) AS month_start,
         CAST(SUM(actual_fare) AS DECIMAL(38,9)) AS gross_fare,
         CAST(COALESCE(SUM(CASE WHEN surge_multiplier > 1 THEN actual_fare END), 0) AS DECIMAL(38,9)) AS surged_fare
  FROM stg_trips
  WHERE status = 'completed' AND requested_at IS NOT NULL AND actual_fare IS NOT NULL
  GROUP BY 1, 2) s
