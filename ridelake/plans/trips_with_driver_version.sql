-- needs: stg_trips, drivers_snapshot
-- Each trip with the driver history version valid when it was requested.
SELECT t.trip_id, t.driver_id, t.requested_at, v.driver_status, v.vehicle_id, v.rating, v.valid_from,
       CASE WHEN t.vehicle_id IS NULL OR v.vehicle_id IS NULL THEN NULL
            ELSE t.vehicle_id = v.vehicle_id END AS vehicle_matches
FROM stg_trips t
LEFT JOIN drivers_snapshot v
  ON v.driver_id = t.driver_id AND v.valid_from <= t.requested_at AND v.valid_to > t.requested_at
WHERE t.driver_id IS NOT NULL AND t.requested_at IS NOT NULL
