-- needs: stg_trips
-- Trips whose last version differs in status or fare from the staged one.
WITH newest AS (
  SELECT trip_id, status, actual_fare FROM trips_raw WHERE trip_id >= 0
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST,
                             status DESC NULLS LAST, actual_fare DESC NULLS LAST) = 1)
SELECT s.trip_id, s.city_id, s.requested_at, s.status AS staged_status, n.status AS latest_status,
       s.actual_fare AS staged_fare, CAST(n.actual_fare AS DECIMAL(38,9)) AS latest_fare,
       CAST(CASE WHEN n.status = 'completed' THEN COALESCE(n.actual_fare, 0) ELSE 0 END
            - CASE WHEN s.status = 'completed' THEN COALESCE(s.actual_fare, 0) ELSE 0 END AS DECIMAL(38,9)) AS completed_fare_change
FROM stg_trips s JOIN newest n ON n.trip_id = s.trip_id
WHERE s.status IS DISTINCT FROM n.status OR s.actual_fare IS DISTINCT FROM n.actual_fare
