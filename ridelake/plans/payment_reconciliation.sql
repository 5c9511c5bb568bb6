-- needs: stg_trips, stg_payments
-- Completed trips whose successful payments differ from the fare.
SELECT trip_id, actual_fare, paid_amount, CAST(paid_amount - actual_fare AS DECIMAL(38,9)) AS difference,
       successful_payments
FROM (
  SELECT t.trip_id, t.actual_fare, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,9)) AS paid_amount,
         CAST(COALESCE(p.n, 0) AS BIGINT) AS successful_payments
  FROM stg_trips t
  LEFT JOIN (SELECT trip_id, SUM(amount) AS paid, COUNT(*) AS n FROM stg_payments
             WHERE payment_status = 'success' GROUP BY 1) p ON p.trip_id = t.trip_id
  WHERE t.status = 'completed' AND t.actual_fare IS NOT NULL) s
WHERE paid_amount - actual_fare <> 0
