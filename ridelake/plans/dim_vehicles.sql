-- needs: facts_trips, drivers_snapshot
-- Every vehicle with its current driver and lifetime figures.
WITH ids AS (SELECT vehicle_id FROM facts_trips UNION SELECT vehicle_id FROM drivers_snapshot)
SELECT i.vehicle_id,
       (SELECT d.driver_id FROM drivers_snapshot d WHERE d.vehicle_id = i.vehicle_id AND year(d.valid_to) = 9999
        ORDER BY d.valid_from DESC, d.driver_id LIMIT 1) AS current_driver_id,
       (SELECT COUNT(*) FROM drivers_snapshot d WHERE d.vehicle_id = i.vehicle_id AND year(d.valid_to) = 9999) AS current_drivers,
       COUNT(f.trip_id) AS vehicle_lifetime_trips, CAST(COALESCE(SUM(f.actual_fare), 0) AS DECIMAL(38,9)) AS gross_revenue,
       CAST(COALESCE(SUM(f.net_revenue), 0) AS DECIMAL(38,9)) AS net_revenue,
       MIN(f.requested_at) AS first_trip_at, MAX(f.requested_at) AS last_trip_at
FROM ids i LEFT JOIN facts_trips f ON f.vehicle_id = i.vehicle_id AND f.status = 'completed'
WHERE i.vehicle_id IS NOT NULL GROUP BY i.vehicle_id
