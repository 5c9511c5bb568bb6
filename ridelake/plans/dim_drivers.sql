-- needs: int_driver_metrics
-- Driver dimension.
SELECT driver_id, city_id, driver_status, rating, vehicle_id, onboarding_date, created_at,
       updated_at, driver_lifetime_trips, avg_trip_value, gross_revenue, net_revenue,
       first_trip_at, last_trip_at
FROM int_driver_metrics
