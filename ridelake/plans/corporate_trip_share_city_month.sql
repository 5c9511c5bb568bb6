-- needs: stg_trips
-- Monthly share of corporate trips per city.
SELECT city_id, CAST(date_trunc('month', requested_at) AS DATE) AS month_start, COUNT(*) AS trips,
       COUNT(CASE WHEN is_corporate THEN 1 END) AS corporate,
       COUNT(CASE WHEN is_corporate IS NULL THEN 1 END) AS unknown,
       COUNT(CASE WHEN is_corporate THEN 1 END) / COUNT(*) AS corporate_share
FROM stg_trips WHERE requested_at IS NOT NULL
GROUP BY 1, 2
