-- needs: drivers_snapshot
-- Driver versions whose rating is more than a tenth from the previous known one.
SELECT driver_id, valid_from, previous_valid_from, previous_rating, rating,
       CAST(rating - previous_rating AS DECIMAL(38,9)) AS rating_change
FROM (SELECT driver_id, valid_from, rating, LAG(valid_from) OVER w AS previous_valid_from, LAG(rating) OVER w AS previous_rating
      FROM drivers_snapshot WHERE rating IS NOT NULL WINDOW w AS (PARTITION BY driver_id ORDER BY valid_from)) v
WHERE abs(rating - previous_rating) > 0.1
