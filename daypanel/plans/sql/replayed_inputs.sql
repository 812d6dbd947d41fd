WITH days AS (
    SELECT DISTINCT date::DATE + 1 AS today
    FROM (SELECT date FROM daily_weather UNION SELECT date FROM weather_feed)
    WHERE today >= DATE '2013-01-01'
), winners AS (
    SELECT *
    FROM weather_feed JOIN days ON received_at < today + INTERVAL 12 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY today, station_id, city_name, date ORDER BY received_at DESC, report_id DESC
    ) = 1
), known AS (
    SELECT today, station_id, city_name, date, season, min_temp_c, avg_temp_c, max_temp_c
    FROM (FROM daily_weather, days) ANTI JOIN winners USING (today, station_id, city_name, date)
    UNION ALL
    SELECT today, station_id, city_name, date, season, min_temp_c, avg_temp_c, max_temp_c
    FROM winners
    WHERE NOT withdrawn
), history AS (
    SELECT *
    FROM known
    WHERE city_name IS NOT NULL AND min_temp_c IS NOT NULL AND date < today
    QUALIFY row_number() OVER (
        PARTITION BY today, station_id, city_name, date::DATE
        ORDER BY min_temp_c, avg_temp_c, max_temp_c, season
    ) = 1
)
SELECT station_id, city_name, today AS forecast_date, season,
    min_temp_c AS prev_day_min_temp, avg_temp_c AS prev_day_avg_temp,
    max_temp_c AS prev_day_max_temp,
    avg(min_temp_c) OVER (w ROWS 6 PRECEDING) AS rolling_7d_min_temp,
    avg(min_temp_c) OVER (w ROWS 29 PRECEDING) AS rolling_30d_min_temp,
    min_temp_c - lag(min_temp_c) OVER w AS temp_trend
FROM history
WINDOW w AS (PARTITION BY today, station_id, city_name ORDER BY date)
QUALIFY date::DATE + 1 = today
