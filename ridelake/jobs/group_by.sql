-- needs: facts_trips, dim_drivers
-- Completed fact revenue per driver, the driver's city and rating.
SELECT f.driver_id, d.city_id, d.rating, CAST(SUM(f.net_revenue) AS DECIMAL(38,9)) AS total_driver_revenue
FROM facts_trips f JOIN dim_drivers d ON d.driver_id = f.driver_id
WHERE f.status = 'completed'
GROUP BY 1, 2, 3
