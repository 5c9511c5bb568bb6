-- needs: stg_trips
-- Distinct cities per rider over completed trips.
SELECT rider_id, COUNT(DISTINCT city_id) AS count_cities_visited
FROM stg_trips WHERE status = 'completed' GROUP BY rider_id
