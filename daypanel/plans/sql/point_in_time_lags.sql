WITH known AS (
    SELECT * FROM weather_feed
    WHERE city_name IS NOT NULL AND received_at < date::DATE + INTERVAL 36 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY station_id, city_name, date ORDER BY received_at DESC, report_id DESC
    ) = 1
), views AS (
    SELECT true AS at_noon, * FROM known UNION ALL SELECT false, * FROM ${winning_reports}
)
SELECT station_id, city_name, date::DATE + 1 AS forecast_date,
    min(min_temp_c) FILTER (at_noon AND NOT withdrawn) AS known_prev_min,
    min(min_temp_c) FILTER (NOT at_noon AND NOT withdrawn) AS final_prev_min,
    known_prev_min IS DISTINCT FROM final_prev_min AS hindsight
FROM views
GROUP BY 1, 2, 3
