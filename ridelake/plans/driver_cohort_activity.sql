-- needs: stg_drivers, stg_trips
-- Drivers by onboarding month, active per calendar month of completed trips.
SELECT a.cohort_month, a.activity_month, s.cohort_size, a.active_drivers, a.trips, a.gross_fare
FROM (SELECT c.cohort_month, CAST(date_trunc('month', t.requested_at) AS DATE) AS activity_month,
             COUNT(DISTINCT t.driver_id) AS active_drivers, COUNT(*) AS trips,
             CAST(COALESCE(SUM(t.actual_fare), 0) AS DECIMAL(38,9)) AS gross_fare
      FROM stg_trips t
      JOIN (SELECT driver_id, CAST(date_trunc('month', onboarding_date) AS DATE) AS cohort_month
            FROM stg_drivers WHERE onboarding_date IS NOT NULL) c ON c.driver_id = t.driver_id
      WHERE t.status = 'completed' AND t.requested_at IS NOT NULL
      GROUP BY 1, 2) a
JOIN (SELECT CAST(date_trunc('month', onboarding_date) AS DATE) AS cohort_month, COUNT(*) AS cohort_size
      FROM stg_drivers WHERE onboarding_date IS NOT NULL GROUP BY 1) s ON s.cohort_month = a.cohort_month
