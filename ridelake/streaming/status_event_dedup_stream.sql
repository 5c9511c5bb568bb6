-- First arrival of each event id: earliest load, then event time, driver and status (NULL first).
SELECT event_id, driver_id, status, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       _loaded_at AT TIME ZONE 'UTC' AS _loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at ASC NULLS FIRST,
                event_timestamp ASC NULLS FIRST, driver_id ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
      FROM driver_status_events_raw WHERE event_id >= 0) s
WHERE rn = 1
