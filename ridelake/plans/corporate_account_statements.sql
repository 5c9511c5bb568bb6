-- needs: stg_trips, stg_payments
-- Rides billed, payments received and the running balance per corporate account and month.
WITH billed AS (SELECT * FROM stg_trips WHERE status = 'completed' AND is_corporate AND rider_id IS NOT NULL AND requested_at IS NOT NULL),
entries AS (
  SELECT rider_id, CAST(date_trunc('month', requested_at) AS DATE) AS month_start, 1 AS n, COALESCE(actual_fare, 0) AS fare, 0 AS paid FROM billed
  UNION ALL
  SELECT b.rider_id, CAST(date_trunc('month', p.created_at) AS DATE), 0, 0, COALESCE(p.amount, 0)
  FROM stg_payments p JOIN billed b ON b.trip_id = p.trip_id
  WHERE p.payment_status = 'success' AND p.created_at IS NOT NULL),
months AS (SELECT rider_id, month_start, SUM(n) AS trips, SUM(fare) AS billed, SUM(paid) AS paid FROM entries GROUP BY 1, 2)
SELECT rider_id, month_start, CAST(trips AS BIGINT) AS trips,
       CAST(SUM(billed - paid) OVER w - (billed - paid) AS DECIMAL(38,9)) AS opening_balance,
       CAST(billed AS DECIMAL(38,9)) AS billed, CAST(paid AS DECIMAL(38,9)) AS paid,
       CAST(SUM(billed - paid) OVER w AS DECIMAL(38,9)) AS closing_balance
FROM months WINDOW w AS (PARTITION BY rider_id ORDER BY month_start)
