-- needs: stg_payments
-- Amount minus fee per payment.
SELECT payment_id, amount, fee, CAST(amount - fee AS DECIMAL(38,9)) AS net_amount FROM stg_payments
