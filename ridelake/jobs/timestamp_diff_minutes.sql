-- needs: int_trips
-- Whole minutes from pickup to drop-off per trip.
SELECT trip_id, pickup_at, dropoff_at, trip_duration_minutes FROM int_trips
