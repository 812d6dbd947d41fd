WITH moments AS (
    SELECT date, floor(grid_lat / 2.5 + 0.5) AS y, floor(grid_lon / 2.5 + 144.5) % 144 AS x,
        avg(pressure_hpa) AS pressure, avg(humidity_pct) AS humidity,
        avg(wind_east_ms) AS east, avg(wind_north_ms) AS north
    FROM reanalysis
    GROUP BY ALL
), yesterday AS (
    SELECT date::DATE + 1 AS date, y, x, avg(pressure) AS pressure, avg(humidity) AS humidity,
        avg(east) AS east, avg(north) AS north
    FROM moments
    GROUP BY 1, 2, 3
), days AS (
    SELECT station_id, city_name, date, latitude, longitude, min_temp_c,
        lag(min_temp_c) OVER w AS prev_day_min_temp, lag(avg_temp_c) OVER w AS prev_day_avg_temp,
        lag(max_temp_c) OVER w AS prev_day_max_temp,
        avg(min_temp_c) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d_min_temp,
        avg(min_temp_c) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30d_min_temp,
        lag(min_temp_c) OVER w - lag(min_temp_c, 2) OVER w AS temp_trend,
        floor(latitude / 2.5 + 0.5) AS y, floor(longitude / 2.5 + 144.5) % 144 AS x
    FROM ${station_days} JOIN ${station_positions} USING (station_id)
    WINDOW w AS (PARTITION BY station_id, city_name ORDER BY date)
)
SELECT days.* EXCLUDE (y, x), pressure AS prev_day_pressure_hpa, humidity AS prev_day_humidity_pct,
    sqrt(east * east + north * north) AS prev_day_wind_speed_ms,
    if(prev_day_wind_speed_ms > 0, (degrees(atan2(east, north)) + 180) % 360, NULL)
        AS prev_day_wind_direction
FROM days LEFT JOIN yesterday USING (date, y, x)
