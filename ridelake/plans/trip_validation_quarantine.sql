-- needs: int_trips, stg_riders, stg_drivers, stg_cities
-- Staged trips breaking at least one rule, with the sorted rule names.
SELECT trip_id, failed_rules FROM (
  SELECT t.trip_id, list_sort(list_filter([
      CASE WHEN t.rider_id IS NULL THEN 'not_null:rider_id' END,
      CASE WHEN t.driver_id IS NULL THEN 'not_null:driver_id' END,
      CASE WHEN t.city_id IS NULL THEN 'not_null:city_id' END,
      CASE WHEN t.vehicle_id IS NULL THEN 'not_null:vehicle_id' END,
      CASE WHEN t.requested_at IS NULL THEN 'not_null:requested_at' END,
      CASE WHEN t.pickup_at IS NULL THEN 'not_null:pickup_at' END,
      CASE WHEN t.dropoff_at IS NULL THEN 'not_null:dropoff_at' END,
      CASE WHEN t.status IS NULL THEN 'not_null:status' END,
      CASE WHEN t.estimated_fare IS NULL THEN 'not_null:estimated_fare' END,
      CASE WHEN t.actual_fare IS NULL THEN 'not_null:actual_fare' END,
      CASE WHEN t.payment_method IS NULL THEN 'not_null:payment_method' END,
      CASE WHEN t.is_corporate IS NULL THEN 'not_null:is_corporate' END,
      CASE WHEN t.created_at IS NULL THEN 'not_null:created_at' END,
      CASE WHEN t.updated_at IS NULL THEN 'not_null:updated_at' END,
      CASE WHEN t.status NOT IN ('completed', 'cancelled', 'no_show') THEN 'accepted:status' END,
      CASE WHEN t.payment_method NOT IN ('card', 'wallet', 'cash') THEN 'accepted:payment_method' END,
      CASE WHEN t.rider_id IS NOT NULL AND r.rider_id IS NULL THEN 'relationship:rider_id' END,
      CASE WHEN t.driver_id IS NOT NULL AND d.driver_id IS NULL THEN 'relationship:driver_id' END,
      CASE WHEN t.city_id IS NOT NULL AND c.city_id IS NULL THEN 'relationship:city_id' END,
      CASE WHEN t.status = 'completed' AND t.trip_duration_minutes <= 0 THEN 'duration' END
    ], lambda x: x IS NOT NULL)) AS failed_rules
  FROM int_trips t
  LEFT JOIN stg_riders r ON r.rider_id = t.rider_id
  LEFT JOIN stg_drivers d ON d.driver_id = t.driver_id
  LEFT JOIN stg_cities c ON c.city_id = t.city_id) s
WHERE len(failed_rules) > 0
