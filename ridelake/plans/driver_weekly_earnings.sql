-- needs: stg_trips, stg_payments
-- Trips, fares and successful payments per driver and ISO week; fares and payments are summed apart.
WITH done AS (
  SELECT trip_id, driver_id, CAST(date_trunc('week', requested_at) AS DATE) AS week_start, actual_fare
  FROM stg_trips WHERE status = 'completed' AND driver_id IS NOT NULL AND requested_at IS NOT NULL),
fares AS (SELECT driver_id, week_start, COUNT(*) AS trips, SUM(actual_fare) AS fare FROM done GROUP BY 1, 2),
paid AS (
  SELECT driver_id, week_start, SUM(amount) AS amount, SUM(fee) AS fee, SUM(amount - fee) AS net
  FROM done JOIN stg_payments USING (trip_id) WHERE payment_status = 'success' GROUP BY 1, 2)
SELECT driver_id, week_start, trips, COALESCE(fare, 0) AS gross_fare, COALESCE(amount, 0) AS paid_amount,
       COALESCE(fee, 0) AS paid_fee, COALESCE(net, 0) AS net_revenue
FROM fares LEFT JOIN paid USING (driver_id, week_start)
