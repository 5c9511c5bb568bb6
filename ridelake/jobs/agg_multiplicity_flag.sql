-- needs: int_payments
-- Whether a trip has more than one payment.
SELECT trip_id, duplicate_payment_flag FROM int_payments
