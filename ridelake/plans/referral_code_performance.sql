-- needs: dim_riders
-- Riders, completed trips and lifetime value per referral code.
SELECT referral_code, COUNT(*) AS riders, CAST(SUM(rider_total_trips) AS BIGINT) AS completed_trips,
       CAST(SUM(rider_lifetime_value) AS DECIMAL(38,9)) AS lifetime_value,
       COUNT(CASE WHEN rider_total_trips > 0 THEN 1 END) AS active_riders
FROM dim_riders WHERE referral_code IS NOT NULL
GROUP BY 1
