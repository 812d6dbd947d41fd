WITH cohort AS (
    SELECT w.* FROM daily_weather w JOIN ${capital_record_ranking} c USING (station_id, city_name)
    WHERE in_cohort
), with_city AS (
    SELECT * FROM cohort JOIN cities USING (station_id, city_name)
), with_country AS (
    SELECT * FROM with_city JOIN countries USING (iso3)
), history AS ${cohort_history},
complete AS (
    SELECT * FROM history WHERE COLUMNS(*) IS NOT NULL
), kept AS (
    SELECT 1 AS step_no, station_id, city_name FROM daily_weather
    UNION ALL SELECT 2, station_id, city_name
        FROM daily_weather JOIN ${capital_series} c USING (station_id, city_name)
    UNION ALL SELECT 3, station_id, city_name FROM cohort
    UNION ALL SELECT 4, station_id, city_name FROM with_city
    UNION ALL SELECT 5, station_id, city_name FROM with_country
    UNION ALL SELECT 6, station_id, city_name FROM with_country WHERE min_temp_c IS NOT NULL
    UNION ALL SELECT 7, station_id, city_name FROM history WHERE temp_trend IS NOT NULL
    UNION ALL SELECT 8, station_id, city_name FROM complete
    UNION ALL SELECT if(year < 2010, 9, 10), station_id, city_name FROM complete
), steps (step_no, step) AS (
    VALUES (1, 'loaded'), (2, 'capitals'), (3, 'cohort'), (4, 'with_city'), (5, 'with_country'),
        (6, 'with_target'), (7, 'with_history'), (8, 'complete'), (9, 'train'), (10, 'test')
)
SELECT step_no, step, count(station_id) AS n_rows,
    count(DISTINCT (station_id, city_name)) FILTER (station_id IS NOT NULL) AS n_series
FROM steps LEFT JOIN kept USING (step_no)
GROUP BY 1, 2
