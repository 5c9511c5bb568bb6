-- needs: driver_daily_online_hours, stg_trips
-- Share of each driver's online time per day spent on completed trips.
SELECT COALESCE(o.driver_id, t.driver_id) AS driver_id,
       COALESCE(o.activity_date, t.activity_date) AS activity_date,
       COALESCE(o.online_hours, 0.0) AS online_hours,
       COALESCE(t.trip_hours, 0.0) AS trip_hours,
       CASE WHEN COALESCE(o.online_hours, 0.0) <> 0
            THEN COALESCE(t.trip_hours, 0.0) / o.online_hours END AS utilization
FROM driver_daily_online_hours o
FULL OUTER JOIN (
  SELECT driver_id, activity_date, SUM(piece) / 3600000000.0 AS trip_hours
  FROM (
    SELECT driver_id, CAST(d AS DATE) AS activity_date,
           LEAST(epoch_us(dropoff_at), epoch_us(d) + 86400000000)
             - GREATEST(epoch_us(pickup_at), epoch_us(d)) AS piece
    FROM stg_trips,
         LATERAL (SELECT unnest(generate_series(date_trunc('day', pickup_at),
                                                date_trunc('day', dropoff_at - INTERVAL 1 MICROSECOND),
                                                INTERVAL 1 DAY)) AS d)
    WHERE status = 'completed' AND driver_id IS NOT NULL AND pickup_at < dropoff_at) x
  WHERE piece > 0
  GROUP BY 1, 2) t ON t.driver_id = o.driver_id AND t.activity_date = o.activity_date
