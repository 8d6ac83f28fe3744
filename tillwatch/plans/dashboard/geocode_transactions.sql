-- uses: served, located_cardholders
SELECT
    transaction_id,
    if(is_located, latitude, shop.city_lat) AS latitude,
    if(is_located, longitude, shop.city_lon) AS longitude,
    if(is_located, 'reported', if(shop.city IS NULL, 'unknown', 'city')) AS location_source,
    if(has_home, home_lat, home.city_lat) AS home_lat,
    if(has_home, home_lon, home.city_lon) AS home_lon,
    if(has_home, 'reported', if(home.city IS NULL, 'unknown', 'city')) AS home_source
FROM served
LEFT JOIN located_cardholders USING (customer_id)
LEFT JOIN cities shop ON shop.city = transaction_city
LEFT JOIN cities home ON home.city = customer_home_city
