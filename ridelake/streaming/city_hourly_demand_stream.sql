-- Final state of the streaming demand counts: distinct trips per city and UTC hour.
SELECT city_id, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS window_start,
       COUNT(DISTINCT trip_id) AS requests
FROM trips_raw WHERE trip_id >= 0 AND requested_at IS NOT NULL
GROUP BY 1, 2
