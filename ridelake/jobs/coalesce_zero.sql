-- needs: stg_riders, stg_trips
-- Rider lifetime value and trip count with missing values as zero.
SELECT r.rider_id, CAST(COALESCE(t.ltv, 0) AS DECIMAL(38,9)) AS rider_lifetime_value,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS rider_total_trips
FROM stg_riders r
LEFT JOIN (SELECT rider_id, SUM(actual_fare) AS ltv, COUNT(*) AS n FROM stg_trips
           WHERE status = 'completed' GROUP BY rider_id) t ON t.rider_id = r.rider_id
