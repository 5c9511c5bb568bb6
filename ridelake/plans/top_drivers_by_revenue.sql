-- needs: facts_trips, dim_drivers
-- Ten drivers with the highest summed fact net revenue over completed trips.
SELECT d.driver_id, d.city_id, d.rating, f.total AS total_driver_revenue
FROM (SELECT driver_id, SUM(net_revenue) AS total FROM facts_trips
      WHERE status = 'completed' GROUP BY driver_id) f
JOIN dim_drivers d ON d.driver_id = f.driver_id
ORDER BY total_driver_revenue DESC NULLS LAST, d.driver_id ASC
LIMIT 10
