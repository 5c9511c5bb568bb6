-- needs: stg_trips
-- Month-over-month growth of completed fare per city.
SELECT m.city_id, m.month_start, m.gross_fare, p.gross_fare AS prev_gross_fare,
       CASE WHEN p.gross_fare <> 0 THEN CAST(m.gross_fare - p.gross_fare AS DOUBLE) / CAST(p.gross_fare AS DOUBLE) END AS growth
FROM (SELECT city_id, CAST(date_trunc('month', requested_at) AS DATE) AS month_start,
             CAST(COALESCE(SUM(actual_fare), 0) AS DECIMAL(38,9)) AS gross_fare
      FROM stg_trips WHERE status = 'completed' AND city_id IS NOT NULL AND requested_at IS NOT NULL
      GROUP BY 1, 2) m
LEFT JOIN (SELECT city_id, CAST(date_trunc('month', requested_at) AS DATE) AS month_start,
                  CAST(COALESCE(SUM(actual_fare), 0) AS DECIMAL(38,9)) AS gross_fare
           FROM stg_trips WHERE status = 'completed' AND city_id IS NOT NULL AND requested_at IS NOT NULL
           GROUP BY 1, 2) p
  ON p.city_id = m.city_id AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
