WITH counted AS (
    SELECT c.station_id, c.city_name, count(w.station_id) AS n_rows,
        count(min_temp_c) AS n_with_target
    FROM ${capital_series} c
    LEFT JOIN daily_weather w ON w.station_id = c.station_id AND w.city_name = c.city_name
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_rows DESC, station_id, city_name) AS record_rank
    FROM counted
)
SELECT *, record_rank <= 10 AND n_rows > 0 AS in_cohort FROM ranked
