-- needs: dim_riders
-- Riders with completed trips but none in the 90 days before 2026-01-01.
SELECT rider_id, country, last_ride_date, rider_total_trips, rider_lifetime_value,
       CAST((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(last_ride_date)) // 86400000000 AS INTEGER) AS days_inactive
FROM dim_riders
WHERE rider_total_trips > 0 AND last_ride_date < TIMESTAMP '2026-01-01' - INTERVAL 90 DAY
