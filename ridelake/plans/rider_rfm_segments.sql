-- needs: dim_riders
-- Recency, frequency and monetary scores from the share of riders with a worse value;
-- an unknown last ride time is worse than any.
SELECT rider_id, recency_days, frequency, monetary,
       CAST(LEAST(5, 1 + floor(5 * (COUNT(*) OVER (ORDER BY recency_days DESC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                  - COUNT(*) OVER (PARTITION BY recency_days)) / n)) AS INTEGER) AS r_score,
       CAST(LEAST(5, 1 + floor(5 * (COUNT(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                  - COUNT(*) OVER (PARTITION BY frequency)) / n)) AS INTEGER) AS f_score,
       CAST(LEAST(5, 1 + floor(5 * (COUNT(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                  - COUNT(*) OVER (PARTITION BY monetary)) / n)) AS INTEGER) AS m_score
FROM (SELECT rider_id, CAST(date_diff('day', CAST(last_ride_date AS DATE), DATE '2026-01-01') AS INTEGER) AS recency_days,
             rider_total_trips AS frequency, rider_lifetime_value AS monetary,
             COUNT(*) OVER () AS n
      FROM dim_riders WHERE rider_total_trips > 0) s
