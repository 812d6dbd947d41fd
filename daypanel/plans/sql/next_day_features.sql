SELECT station_id, city_name, date + 1 AS forecast_date, season,
    year(date + 1)::INT AS year, month(date + 1)::INT AS month, day(date + 1)::INT AS day,
    min_temp_c AS prev_day_min_temp, avg_temp_c AS prev_day_avg_temp,
        max_temp_c AS prev_day_max_temp,
    avg(min_temp_c) OVER (w ROWS 6 PRECEDING) AS rolling_7d_min_temp,
    avg(min_temp_c) OVER (w ROWS 29 PRECEDING) AS rolling_30d_min_temp,
    min_temp_c - lag(min_temp_c) OVER w AS temp_trend
FROM ${station_days}
WINDOW w AS (PARTITION BY station_id, city_name ORDER BY date)
QUALIFY lead(date) OVER w IS NULL
