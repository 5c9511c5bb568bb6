-- needs: int_payments
-- Successful and failed payments per trip.
SELECT trip_id, successful_payments, failed_payments FROM int_payments
