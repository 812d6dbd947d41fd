WITH RECURSIVE ahead AS (
    SELECT station_id, city_name, 0 AS horizon, max(date) AS forecast_date,
        list(min_temp_c ORDER BY date DESC)[:7] AS latest_first
    FROM ${daily_minima}
    GROUP BY 1, 2
    UNION ALL
    SELECT station_id, city_name, horizon + 1, forecast_date + 1,
        list_prepend(list_avg(latest_first), latest_first)[:7]
    FROM ahead WHERE horizon < 7
)
SELECT station_id, city_name, horizon, forecast_date, latest_first[1] AS prediction
FROM ahead WHERE horizon > 0
