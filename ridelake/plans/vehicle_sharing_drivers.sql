-- needs: stg_trips
-- Vehicles on trips of more than one driver.
SELECT vehicle_id, COUNT(DISTINCT driver_id) AS drivers, COUNT(*) AS trips,
       MIN(requested_at) AS first_seen, MAX(requested_at) AS last_seen
FROM stg_trips WHERE vehicle_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT driver_id) >= 2
