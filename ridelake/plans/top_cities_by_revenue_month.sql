-- needs: facts_trips, dim_cities
-- Each month's three cities with the most fact net revenue.
SELECT month_start, city_id, city_name, net_revenue, city_rank FROM (
  SELECT *, CAST(RANK() OVER (PARTITION BY month_start ORDER BY net_revenue DESC) AS INTEGER) AS city_rank
  FROM (SELECT CAST(date_trunc('month', f.requested_at) AS DATE) AS month_start, f.city_id, c.city_name,
               CAST(SUM(f.net_revenue) AS DECIMAL(38,9)) AS net_revenue
        FROM facts_trips f JOIN dim_cities c ON c.city_id = f.city_id
        WHERE f.status = 'completed' AND f.requested_at IS NOT NULL AND f.net_revenue IS NOT NULL
        GROUP BY 1, 2, 3) m) r
WHERE city_rank <= 3
