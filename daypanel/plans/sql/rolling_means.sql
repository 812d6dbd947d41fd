SELECT station_id, city_name, date, min_temp_c,
    avg(min_temp_c) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d_min_temp,
    avg(min_temp_c) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30d_min_temp,
    row_number() OVER w > 7 AS full_7, row_number() OVER w > 30 AS full_30
FROM daily_weather
WHERE min_temp_c IS NOT NULL
WINDOW w AS (PARTITION BY station_id, city_name ORDER BY date NULLS FIRST, min_temp_c)
