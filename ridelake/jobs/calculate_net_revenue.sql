-- needs: stg_payments
-- Net revenue of each successful payment.
SELECT payment_id, trip_id, CAST(amount - fee AS DECIMAL(38,9)) AS net_revenue
FROM stg_payments WHERE payment_status = 'success'
