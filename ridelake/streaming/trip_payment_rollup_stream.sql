-- needs: int_payments
-- Final state of the streaming payment rollup: the batch rollup of every landed payment.
SELECT * FROM int_payments
