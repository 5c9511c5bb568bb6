-- needs: stg_driver_status_events_full
-- Raw events strictly after the fully staged target's latest event time.
SELECT event_id, driver_id, status, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       _loaded_at AT TIME ZONE 'UTC' AS _loaded_at
FROM driver_status_events_raw
WHERE (SELECT MAX(event_timestamp) FROM stg_driver_status_events_full) IS NULL
   OR event_timestamp AT TIME ZONE 'UTC' > (SELECT MAX(event_timestamp) FROM stg_driver_status_events_full)
