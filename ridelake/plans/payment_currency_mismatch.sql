-- needs: stg_payments, stg_trips
-- Successful payments that are not in the most common currency of the trip's city.
WITH paid AS (
  SELECT p.payment_id, p.trip_id, t.city_id, p.currency, upper(trim(p.currency, ' ')) AS plain, p.amount
  FROM stg_payments p JOIN stg_trips t USING (trip_id)
  WHERE p.payment_status = 'success' AND p.currency IS NOT NULL AND t.city_id IS NOT NULL),
ranked AS (
  SELECT city_id, plain, row_number() OVER (PARTITION BY city_id ORDER BY COUNT(*) DESC, plain) AS place
  FROM paid GROUP BY 1, 2)
SELECT payment_id, trip_id, city_id, currency, r.plain AS usual_currency, amount
FROM paid JOIN ranked r USING (city_id) WHERE r.place = 1 AND paid.plain <> r.plain
