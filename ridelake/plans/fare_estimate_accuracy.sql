-- needs: stg_trips
-- Error of actual against estimated fare per city.
SELECT city_id, COUNT(*) AS trips,
       AVG(ABS(CAST(actual_fare AS DOUBLE) - CAST(estimated_fare AS DOUBLE))) AS mean_abs_error,
       AVG(ABS(CAST(actual_fare AS DOUBLE) - CAST(estimated_fare AS DOUBLE)) / CAST(estimated_fare AS DOUBLE)) AS mean_rel_error,
       AVG(CASE WHEN actual_fare > estimated_fare THEN 1.0 ELSE 0.0 END) AS over_share
FROM stg_trips
WHERE status = 'completed' AND actual_fare IS NOT NULL AND estimated_fare > 0
GROUP BY 1
