-- needs: stg_riders, stg_trips
-- Days from signup to first completed trip, per signup month.
SELECT signup_month, COUNT(*) AS signups, COUNT(latency) AS activated,
       COUNT(CASE WHEN latency <= 30 THEN 1 END) AS activated_30d,
       CAST(MIN(CASE WHEN cume >= 0.5 * act THEN latency END) AS INTEGER) AS median_latency_days
FROM (
  SELECT *, COUNT(latency) OVER (PARTITION BY signup_month ORDER BY latency
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cume,
         COUNT(latency) OVER (PARTITION BY signup_month) AS act
  FROM (
    SELECT r.rider_id, CAST(date_trunc('month', r.signup_date) AS DATE) AS signup_month,
           date_diff('day', r.signup_date, CAST(MIN(t.requested_at) AS DATE)) AS latency
    FROM stg_riders r
    LEFT JOIN stg_trips t ON t.rider_id = r.rider_id AND t.status = 'completed'
         AND t.requested_at IS NOT NULL AND CAST(t.requested_at AS DATE) >= r.signup_date
    WHERE r.signup_date IS NOT NULL
    GROUP BY r.rider_id, r.signup_date) x) y
GROUP BY 1
