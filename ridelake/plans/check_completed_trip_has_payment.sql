-- needs: stg_trips, stg_payments
-- Completed trips with no successful payment.
SELECT t.trip_id FROM stg_trips t
WHERE t.status = 'completed'
  AND NOT EXISTS (SELECT 1 FROM stg_payments p
                  WHERE p.trip_id = t.trip_id AND p.payment_status = 'success')
