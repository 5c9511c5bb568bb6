-- needs: driver_online_sessions
-- Online hours per driver and UTC day from closed sessions split at midnight.
SELECT p.driver_id, p.activity_date, p.online_hours,
       CAST(COALESCE(s.started, 0) AS BIGINT) AS sessions_started
FROM (
  SELECT driver_id, activity_date, SUM(piece) / 3600000000.0 AS online_hours
  FROM (
    SELECT driver_id, CAST(d AS DATE) AS activity_date,
           LEAST(epoch_us(ended_at), epoch_us(d) + 86400000000)
             - GREATEST(epoch_us(started_at), epoch_us(d)) AS piece
    FROM driver_online_sessions,
         LATERAL (SELECT unnest(generate_series(date_trunc('day', started_at),
                                                date_trunc('day', ended_at - INTERVAL 1 MICROSECOND),
                                                INTERVAL 1 DAY)) AS d)
    WHERE ended_at IS NOT NULL AND ended_at > started_at) x
  WHERE piece > 0
  GROUP BY 1, 2) p
LEFT JOIN (SELECT driver_id, CAST(started_at AS DATE) AS activity_date, COUNT(*) AS started
           FROM driver_online_sessions WHERE ended_at IS NOT NULL GROUP BY 1, 2) s
  ON s.driver_id = p.driver_id AND s.activity_date = p.activity_date
