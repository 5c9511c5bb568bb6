-- Staged cities: valid keys, earliest launch date per city, ties by name then country.
SELECT city_id, city_name, country, launch_date FROM (
  SELECT city_id, city_name, country, launch_date,
         row_number() OVER (PARTITION BY city_id ORDER BY launch_date ASC NULLS FIRST,
                            city_name ASC NULLS FIRST, country ASC NULLS FIRST) AS rn
  FROM cities_raw WHERE city_id >= 0) s
WHERE rn = 1
