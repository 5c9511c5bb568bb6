-- needs: stg_cities
-- City dimension.
SELECT city_id, city_name, country, launch_date FROM stg_cities
