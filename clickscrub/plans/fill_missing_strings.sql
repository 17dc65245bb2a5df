-- Customer accounts with NULL text replaced by 'unknown'.
SELECT id, coalesce(first_name, 'unknown') AS first_name, coalesce(last_name, 'unknown') AS last_name, coalesce(email, 'unknown') AS email, age, coalesce(gender, 'unknown') AS gender, coalesce(state, 'unknown') AS state, coalesce(street_address, 'unknown') AS street_address, coalesce(postal_code, 'unknown') AS postal_code, coalesce(city, 'unknown') AS city, coalesce(country, 'unknown') AS country, latitude, longitude, coalesce(traffic_source, 'unknown') AS traffic_source, created_at, coalesce(user_geom, 'unknown') AS user_geom FROM site_users
