-- needs: facts_trips, dim_drivers
-- Completed facts joined to the driver dimension.
SELECT f.driver_id, f.trip_id, f.net_revenue, d.city_id, d.rating
FROM facts_trips f JOIN dim_drivers d ON d.driver_id = f.driver_id
WHERE f.status = 'completed'
