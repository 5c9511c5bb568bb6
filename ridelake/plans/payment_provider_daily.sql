-- needs: stg_payments
-- Daily payment outcomes per provider.
SELECT payment_provider, CAST(created_at AS DATE) AS payment_date, COUNT(*) AS payments,
       COUNT(CASE WHEN payment_status = 'success' THEN 1 END) AS succeeded,
       COUNT(CASE WHEN payment_status = 'failed' THEN 1 END) AS failed,
       COUNT(*) - COUNT(CASE WHEN payment_status = 'success' THEN 1 END)
                - COUNT(CASE WHEN payment_status = 'failed' THEN 1 END) AS other,
       CAST(COALESCE(SUM(CASE WHEN payment_status = 'success' THEN amount END), 0) AS DECIMAL(38,9)) AS success_amount,
       CAST(COALESCE(SUM(CASE WHEN payment_status = 'success' THEN fee END), 0) AS DECIMAL(38,9)) AS success_fee,
       COUNT(CASE WHEN payment_status = 'success' THEN 1 END) / COUNT(*) AS success_rate
FROM stg_payments WHERE created_at IS NOT NULL
GROUP BY 1, 2
