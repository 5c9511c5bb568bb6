-- needs: stg_trips, stg_payments
-- Completed trips joined to their successful payments.
SELECT t.trip_id, t.driver_id, t.status, p.payment_id, p.payment_status, p.amount, p.fee
FROM stg_trips t JOIN stg_payments p ON p.trip_id = t.trip_id
WHERE t.status = 'completed' AND p.payment_status = 'success'
