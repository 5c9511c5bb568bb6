-- needs: facts_trips
-- Trips with a duplicate-payment, failed-payment or extreme-surge flag.
SELECT trip_id, city_id, driver_id, rider_id, duplicate_payment_flag,
       failed_payment_on_completed_trip, extreme_surge_flag
FROM facts_trips
WHERE duplicate_payment_flag = 'Y' OR failed_payment_on_completed_trip = 'Y'
   OR extreme_surge_flag = 'Y'
