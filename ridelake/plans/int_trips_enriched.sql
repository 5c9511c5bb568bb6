-- needs: int_trips, int_payments
-- Every trip with its payment rollup and the failed-payment-on-completed-trip flag.
SELECT t.*, p.net_revenue, p.successful_payments, p.failed_payments, p.duplicate_payment_flag,
       CASE WHEN t.status = 'completed' AND p.successful_payments = 0 THEN 'Y' ELSE 'N' END
         AS failed_payment_on_completed_trip
FROM int_trips t LEFT JOIN int_payments p ON p.trip_id = t.trip_id
