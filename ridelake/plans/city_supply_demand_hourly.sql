-- needs: driver_online_sessions, stg_drivers, stg_trips
-- Driver time online and ride requests per city and hour.
WITH pieces AS (
  SELECT d.city_id, h AS hour_start, s.driver_id,
         LEAST(epoch_us(ended_at), epoch_us(h) + 3600000000) - GREATEST(epoch_us(started_at), epoch_us(h)) AS piece
  FROM driver_online_sessions s
  CROSS JOIN LATERAL (SELECT unnest(generate_series(date_trunc('hour', started_at),
                                                    date_trunc('hour', ended_at - INTERVAL 1 MICROSECOND),
                                                    INTERVAL 1 HOUR)) AS h)
  LEFT JOIN stg_drivers d ON d.driver_id = s.driver_id
  WHERE ended_at > started_at),
hours AS (
  SELECT city_id, hour_start, COUNT(DISTINCT driver_id) AS online_drivers, SUM(piece) AS micros, 0 AS requests, 0 AS completed
  FROM pieces GROUP BY 1, 2
  UNION ALL
  SELECT city_id, date_trunc('hour', requested_at), 0, 0, COUNT(*), COUNT(*) FILTER (status = 'completed')
  FROM stg_trips WHERE requested_at IS NOT NULL GROUP BY 1, 2)
SELECT city_id, hour_start, CAST(SUM(online_drivers) AS BIGINT) AS online_drivers, SUM(micros) / 3600000000.0 AS online_hours,
       CAST(SUM(requests) AS BIGINT) AS requests, CAST(SUM(completed) AS BIGINT) AS completed,
       CASE WHEN SUM(micros) > 0 THEN SUM(requests) / (SUM(micros) / 3600000000.0) END AS requests_per_online_hour
FROM hours GROUP BY 1, 2
