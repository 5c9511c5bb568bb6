-- needs: stg_drivers, stg_trips, stg_payments
-- Every staged driver with lifetime measures over completed trips; the mean fare is
-- computed from the exact sum and count and rounded half up at nine digits.
SELECT d.driver_id, d.city_id, d.driver_status, d.rating, d.vehicle_id, d.onboarding_date,
       d.created_at, d.updated_at,
       CAST(COALESCE(t.trips, 0) AS BIGINT) AS driver_lifetime_trips,
       COALESCE(CASE WHEN t.fares > 0 THEN
         CAST(CASE WHEN t.scaled >= 0 THEN (2 * t.scaled + t.fares) // (2 * t.fares)
                   ELSE -((-2 * t.scaled + t.fares) // (2 * t.fares)) END AS DECIMAL(38,0))
         * CAST(0.000000001 AS DECIMAL(10,9)) END, 0) AS avg_trip_value,
       CAST(COALESCE(t.gross, 0) AS DECIMAL(38,9)) AS gross_revenue,
       CAST(COALESCE(p.net, 0) AS DECIMAL(38,9)) AS net_revenue,
       t.first_trip_at, t.last_trip_at
FROM stg_drivers d
LEFT JOIN (
  SELECT driver_id, COUNT(*) AS trips, COUNT(actual_fare) AS fares, SUM(actual_fare) AS gross,
         CAST(SUM(actual_fare) * 1000000000 AS HUGEINT) AS scaled,
         MIN(requested_at) AS first_trip_at, MAX(requested_at) AS last_trip_at
  FROM stg_trips WHERE status = 'completed' GROUP BY driver_id) t ON t.driver_id = d.driver_id
LEFT JOIN (
  SELECT t.driver_id, SUM(p.amount - p.fee) AS net
  FROM stg_trips t JOIN stg_payments p ON p.trip_id = t.trip_id
  WHERE t.status = 'completed' AND p.payment_status = 'success'
  GROUP BY t.driver_id) p ON p.driver_id = d.driver_id
