-- Staged payments: earliest created row per payment id.
SELECT payment_id, trip_id, payment_status, payment_provider, amount, fee, currency,
       created_at AT TIME ZONE 'UTC' AS created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY created_at ASC NULLS FIRST,
            trip_id ASC NULLS FIRST, payment_status ASC NULLS FIRST,
            payment_provider ASC NULLS FIRST, amount ASC NULLS FIRST, fee ASC NULLS FIRST,
            currency ASC NULLS FIRST) AS rn
  FROM payments_raw WHERE payment_id >= 0) s
WHERE rn = 1
