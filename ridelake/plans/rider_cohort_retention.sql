-- needs: stg_riders, stg_trips
-- Monthly retention of riders by signup-month cohort.
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_riders,
       a.active_riders / s.cohort_size AS retention
FROM (SELECT c.cohort_month,
             CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', t.requested_at) AS DATE)) AS INTEGER) AS months_since,
             COUNT(DISTINCT t.rider_id) AS active_riders
      FROM stg_trips t
      JOIN (SELECT rider_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
            FROM stg_riders WHERE signup_date IS NOT NULL) c ON c.rider_id = t.rider_id
      WHERE t.status = 'completed' AND t.requested_at IS NOT NULL
        AND CAST(date_trunc('month', t.requested_at) AS DATE) >= c.cohort_month
      GROUP BY 1, 2) a
JOIN (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, COUNT(*) AS cohort_size
      FROM stg_riders WHERE signup_date IS NOT NULL GROUP BY 1) s ON s.cohort_month = a.cohort_month
