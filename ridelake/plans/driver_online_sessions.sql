-- needs: stg_driver_status_events_full
-- Online sessions from an online event to the next offline event.
SELECT driver_id, start_event_id, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS online_seconds
FROM (
  SELECT driver_id, session_no,
         arg_min(event_id, (event_timestamp, event_id)) FILTER (WHERE is_start) AS start_event_id,
         MIN(event_timestamp) FILTER (WHERE is_start) AS started_at,
         arg_min(event_timestamp, (event_timestamp, event_id)) FILTER (WHERE status = 'offline') AS ended_at
  FROM (
    SELECT *, SUM(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM (SELECT *, status = 'online' AND (prev IS NULL OR prev = 'offline') AS is_start
          FROM (SELECT *, LAG(status) OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id) AS prev
                FROM stg_driver_status_events_full
                WHERE status IN ('online', 'offline') AND driver_id IS NOT NULL AND event_timestamp IS NOT NULL) a) b) c
  WHERE session_no > 0
  GROUP BY driver_id, session_no) d
