-- needs: int_rider_metrics
-- Rider dimension.
SELECT rider_id, signup_date, country, referral_code, created_at, rider_lifetime_value,
       rider_total_trips, count_cities_visited, last_ride_date
FROM int_rider_metrics
