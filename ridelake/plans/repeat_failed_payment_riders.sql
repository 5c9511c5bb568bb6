-- needs: stg_trips, stg_payments
-- Riders with failed payments on three or more trips.
SELECT t.rider_id, COUNT(DISTINCT p.trip_id) AS trips_with_failure, COUNT(*) AS failed_payments
FROM stg_payments p JOIN stg_trips t ON t.trip_id = p.trip_id
WHERE p.payment_status = 'failed' AND t.rider_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT p.trip_id) >= 3
