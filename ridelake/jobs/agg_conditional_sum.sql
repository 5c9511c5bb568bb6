-- needs: int_payments
-- Net revenue of successful payments per trip.
SELECT trip_id, net_revenue FROM int_payments
