-- needs: stg_payments
-- Recovery of failed payments by a later success on the same trip, per provider.
SELECT payment_provider, COUNT(*) AS failures, COUNT(delay) AS recovered,
       CAST(MIN(CASE WHEN cume >= 0.5 * rec THEN delay END) AS BIGINT) AS median_recovery_seconds
FROM (
  SELECT *, COUNT(delay) OVER (PARTITION BY payment_provider ORDER BY delay
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cume,
         COUNT(delay) OVER (PARTITION BY payment_provider) AS rec
  FROM (
    SELECT f.payment_provider, f.payment_id,
           (epoch_us(MIN(s.created_at)) - epoch_us(f.created_at)) // 1000000 AS delay
    FROM stg_payments f
    LEFT JOIN stg_payments s ON s.trip_id = f.trip_id AND s.payment_status = 'success'
                             AND s.created_at > f.created_at
    WHERE f.payment_status = 'failed' AND f.trip_id IS NOT NULL AND f.created_at IS NOT NULL
    GROUP BY f.payment_provider, f.payment_id, f.created_at) d) x
GROUP BY 1
