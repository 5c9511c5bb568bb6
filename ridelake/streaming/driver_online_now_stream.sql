-- needs: stg_drivers
-- Drivers whose latest valid status event says online, per home city.
SELECT d.city_id, COUNT(*) AS online_drivers
FROM (SELECT driver_id, arg_max(status, (event_timestamp, COALESCE(event_id, -9223372036854775808))) AS status
      FROM driver_status_events_raw
      WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL AND status IN ('online', 'offline')
      GROUP BY driver_id) e
LEFT JOIN stg_drivers d ON d.driver_id = e.driver_id
WHERE e.status = 'online'
GROUP BY d.city_id
