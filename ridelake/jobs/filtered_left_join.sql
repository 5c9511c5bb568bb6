-- needs: stg_riders, stg_trips
-- Riders with their completed trips.
SELECT r.rider_id, t.trip_id, t.city_id, t.actual_fare, t.requested_at
FROM stg_riders r JOIN stg_trips t ON t.rider_id = r.rider_id
WHERE t.status = 'completed'
