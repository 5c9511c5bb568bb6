-- needs: dim_riders
-- The ten riders with the highest lifetime value.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rider_lifetime_value DESC, rider_id) AS INTEGER) AS position,
       rider_id, country, rider_lifetime_value, rider_total_trips
FROM dim_riders
ORDER BY rider_lifetime_value DESC, rider_id
LIMIT 10
