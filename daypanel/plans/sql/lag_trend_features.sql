SELECT station_id, city_name, date, min_temp_c,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    lag(min_temp_c) OVER w AS prev_day_min_temp,
    lag(avg_temp_c) OVER w AS prev_day_avg_temp,
    lag(max_temp_c) OVER w AS prev_day_max_temp,
    lag(min_temp_c) OVER w - lag(min_temp_c, 2) OVER w AS temp_trend
FROM daily_weather
WHERE min_temp_c IS NOT NULL
WINDOW w AS (
    PARTITION BY station_id, city_name
    ORDER BY date NULLS FIRST, min_temp_c, avg_temp_c NULLS FIRST, max_temp_c NULLS FIRST
)
