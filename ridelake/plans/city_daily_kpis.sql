-- needs: stg_trips
-- Requests, outcomes, completion rate and completed fare per city and UTC day.
SELECT city_id, CAST(requested_at AS DATE) AS trip_date,
       COUNT(*) AS requested,
       COUNT(CASE WHEN status = 'completed' THEN 1 END) AS completed,
       COUNT(CASE WHEN status = 'cancelled' THEN 1 END) AS cancelled,
       COUNT(CASE WHEN status = 'no_show' THEN 1 END) AS no_show,
       CAST(COALESCE(SUM(CASE WHEN status = 'completed' THEN actual_fare END), 0) AS DECIMAL(38,9)) AS gross_fare,
       COUNT(CASE WHEN status = 'completed' THEN 1 END) / COUNT(*) AS completion_rate
FROM stg_trips WHERE requested_at IS NOT NULL
GROUP BY 1, 2
