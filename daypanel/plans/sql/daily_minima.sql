-- The lowest minimum of each series and calendar day.
SELECT station_id, city_name, date::DATE AS date, min(min_temp_c) AS min_temp_c,
    count(*) AS n_readings
FROM daily_weather
WHERE city_name IS NOT NULL AND date IS NOT NULL AND min_temp_c IS NOT NULL
GROUP BY 1, 2, 3
