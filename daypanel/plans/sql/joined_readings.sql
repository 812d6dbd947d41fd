-- Every reading once for each combination of a station row and a country row.
SELECT w.*, latitude, longitude, c.iso3, region, continent, capital
FROM daily_weather w
JOIN cities c ON w.station_id = c.station_id AND w.city_name = c.city_name
JOIN countries k ON c.iso3 = k.iso3
