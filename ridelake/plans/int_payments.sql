-- needs: stg_payments
-- Per-trip payment rollup.
SELECT trip_id,
       CAST(SUM(CASE WHEN payment_status = 'success' THEN amount - fee ELSE 0 END) AS DECIMAL(38,9)) AS net_revenue,
       CAST(COUNT(CASE WHEN payment_status = 'success' THEN 1 END) AS BIGINT) AS successful_payments,
       CAST(COUNT(CASE WHEN payment_status = 'failed' THEN 1 END) AS BIGINT) AS failed_payments,
       CASE WHEN COUNT(*) > 1 THEN 'Y' ELSE 'N' END AS duplicate_payment_flag
FROM stg_payments
GROUP BY trip_id
