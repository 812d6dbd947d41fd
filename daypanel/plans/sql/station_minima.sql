-- The lowest minimum of each station and calendar day, under whatever name.
SELECT station_id, date::DATE AS date, min(min_temp_c) AS min_temp_c
FROM daily_weather WHERE date IS NOT NULL AND min_temp_c IS NOT NULL
GROUP BY 1, 2
