-- needs: stg_trips
-- Exact completed fare per driver.
SELECT driver_id, CAST(SUM(actual_fare) AS DECIMAL(38,9)) AS gross_revenue
FROM stg_trips WHERE status = 'completed' GROUP BY driver_id
