-- needs: stg_riders, stg_trips
-- Every staged rider with lifetime value, trips, cities visited and last ride.
SELECT r.rider_id, r.signup_date, r.country, r.referral_code, r.created_at,
       CAST(COALESCE(t.ltv, 0) AS DECIMAL(38,9)) AS rider_lifetime_value,
       CAST(COALESCE(t.trips, 0) AS BIGINT) AS rider_total_trips,
       CAST(t.cities AS BIGINT) AS count_cities_visited,
       t.last_ride_date
FROM stg_riders r
LEFT JOIN (
  SELECT rider_id, SUM(actual_fare) AS ltv, COUNT(*) AS trips, COUNT(DISTINCT city_id) AS cities,
         MAX(requested_at) AS last_ride_date
  FROM stg_trips WHERE status = 'completed' GROUP BY rider_id) t ON t.rider_id = r.rider_id
