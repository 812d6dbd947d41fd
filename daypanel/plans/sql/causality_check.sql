WITH shifted AS (
    SELECT * REPLACE (
        min_temp_c + if(year(date) >= 2010, 100, 0) AS min_temp_c,
        avg_temp_c + if(year(date) >= 2010, 100, 0) AS avg_temp_c,
        max_temp_c + if(year(date) >= 2010, 100, 0) AS max_temp_c
    )
    FROM daily_weather
), original AS (
    SELECT * FROM ${temperature_features}
), disturbed AS (
    WITH daily_weather AS (SELECT * FROM shifted) SELECT * FROM ${temperature_features}
)
SELECT CASE WHEN date < DATE '2010-01-01' THEN 'before' WHEN date = DATE '2010-01-01' THEN 'on'
        ELSE 'after' END AS period,
    feature, count(*) AS n_rows, count(*) FILTER (abs(a.value - b.value) > 1e-6) AS n_changed
FROM original a JOIN disturbed b USING (station_id, city_name, date, feature)
GROUP BY 1, 2
