-- Full refresh of staged status events: earliest device time per event id.
SELECT event_id, driver_id, status, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp ASC NULLS FIRST,
            driver_id ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
  FROM driver_status_events_raw WHERE event_id >= 0) s
WHERE rn = 1
