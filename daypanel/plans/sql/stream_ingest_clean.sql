SELECT report_id, received_at, station_id, city_name, date, season, min_temp_c, avg_temp_c,
    max_temp_c,
    latitude, longitude, iso3, region, continent
FROM (SELECT DISTINCT * FROM weather_feed) reports
JOIN cities USING (station_id, city_name)
JOIN countries USING (iso3)
WHERE NOT withdrawn AND min_temp_c IS NOT NULL
