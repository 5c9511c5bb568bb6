-- needs: stg_driver_status_events_full
-- Drivers changing status six or more times within one UTC hour.
SELECT driver_id, date_trunc('hour', event_timestamp) AS window_start, COUNT(*) AS changes
FROM (SELECT *, LAG(status) OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id) AS prev
      FROM stg_driver_status_events_full
      WHERE status IN ('online', 'offline') AND driver_id IS NOT NULL AND event_timestamp IS NOT NULL) s
WHERE prev IS NOT NULL AND status <> prev
GROUP BY 1, 2 HAVING COUNT(*) >= 6
