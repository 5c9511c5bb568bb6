-- needs: int_trips
-- Corporate and extreme-surge flags per trip.
SELECT trip_id, corporate_trip_flag, extreme_surge_flag FROM int_trips
