-- How late status events land, per UTC load day.
SELECT CAST(_loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE late <= 7200000000) AS within_2h,
       COUNT(*) FILTER (WHERE late > 7200000000) AS over_2h,
       COUNT(*) FILTER (WHERE late < 0) AS negative,
       MAX(late) // 1000000 AS max_lateness_seconds
FROM (SELECT _loaded_at, epoch_us(_loaded_at) - epoch_us(event_timestamp) AS late
      FROM driver_status_events_raw WHERE event_timestamp IS NOT NULL) s
GROUP BY 1
