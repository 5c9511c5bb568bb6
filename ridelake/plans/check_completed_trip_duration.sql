-- needs: int_trips
-- Completed trips lasting zero whole minutes or less.
SELECT trip_id, trip_duration_minutes FROM int_trips
WHERE status = 'completed' AND trip_duration_minutes <= 0
