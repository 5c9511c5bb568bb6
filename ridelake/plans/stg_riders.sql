-- Staged riders: earliest created row per rider.
SELECT rider_id, signup_date, country, referral_code, created_at AT TIME ZONE 'UTC' AS created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY created_at ASC NULLS FIRST,
            signup_date ASC NULLS FIRST, country ASC NULLS FIRST, referral_code ASC NULLS FIRST) AS rn
  FROM riders_raw WHERE rider_id >= 0) s
WHERE rn = 1
