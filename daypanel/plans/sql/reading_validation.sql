SELECT *,
    concat_ws(
        ',',
        CASE WHEN city_name IS NULL THEN 'no_city' END,
        CASE WHEN date IS NULL THEN 'no_date' END,
        CASE WHEN min_temp_c IS NULL THEN 'no_target' END,
        CASE WHEN min_temp_c NOT BETWEEN -90 AND 60 OR avg_temp_c NOT BETWEEN -90 AND 60
            OR max_temp_c NOT BETWEEN -90 AND 60 THEN 'out_of_range' END,
        CASE WHEN min_temp_c > avg_temp_c OR min_temp_c > max_temp_c OR avg_temp_c > max_temp_c
            THEN 'disordered' END,
        CASE WHEN season IS NULL OR season NOT IN ('Winter', 'Spring', 'Summer', 'Autumn')
            THEN 'bad_season' END
    ) AS reasons
FROM daily_weather
WHERE reasons <> ''
