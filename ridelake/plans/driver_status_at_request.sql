-- needs: stg_trips, stg_driver_status_events_full
-- Each trip with its driver's latest status event at or before the request.
SELECT t.trip_id, t.driver_id, t.requested_at,
       arg_max(e.status, (e.event_timestamp, e.event_id)) AS status_at_request,
       MAX(e.event_timestamp) AS status_since
FROM stg_trips t
LEFT JOIN stg_driver_status_events_full e
  ON e.driver_id = t.driver_id AND e.event_timestamp <= t.requested_at
 AND e.status IN ('online', 'offline') AND e.event_timestamp IS NOT NULL
WHERE t.driver_id IS NOT NULL AND t.requested_at IS NOT NULL
GROUP BY t.trip_id, t.driver_id, t.requested_at
