-- needs: stg_payments
-- Monthly net payment revenue per currency.
SELECT currency, CAST(date_trunc('month', created_at) AS DATE) AS month_start, COUNT(*) AS payments,
       CAST(SUM(amount - fee) AS DECIMAL(38,9)) AS net_revenue
FROM stg_payments WHERE payment_status = 'success' AND created_at IS NOT NULL
GROUP BY 1, 2
