WITH wanted (table_name, names, expected_kind) AS (
    VALUES ('daily_weather', ['station_id', 'city_name', 'season'], 'text'),
        ('daily_weather', ['date'], 'time'),
        ('daily_weather', ['min_temp_c', 'avg_temp_c', 'max_temp_c'], 'number'),
        ('cities', ['station_id', 'city_name', 'iso3'], 'text'),
        ('cities', ['latitude', 'longitude'], 'number'),
        ('countries', ['iso3', 'capital', 'region', 'continent'], 'text')
), expected AS (
    SELECT table_name, unnest(names) AS column_name, expected_kind FROM wanted
), described AS (
    SELECT 'daily_weather' AS table_name, * FROM (DESCRIBE daily_weather)
    UNION ALL SELECT 'cities', * FROM (DESCRIBE cities)
    UNION ALL SELECT 'countries', * FROM (DESCRIBE countries)
), found AS (
    SELECT table_name, column_name,
        CASE WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN regexp_full_match(column_type, 'DATE|TIMESTAMP[A-Z_ ]*') THEN 'time'
            WHEN regexp_full_match(column_type, '[A-Z]*INT(EGER)?|FLOAT|DOUBLE|DECIMAL\(.*\)')
                THEN 'number'
            ELSE 'other' END AS found_kind
    FROM described
), sizes AS (
    SELECT 'daily_weather' AS table_name, count(*) AS n_rows FROM daily_weather
    UNION ALL SELECT 'cities', count(*) FROM cities
    UNION ALL SELECT 'countries', count(*) FROM countries
)
SELECT table_name, column_name, expected_kind, found_kind,
    CASE WHEN found_kind IS NULL THEN 'missing' WHEN expected_kind IS NULL THEN 'extra'
        WHEN found_kind <> expected_kind THEN 'mistyped' ELSE 'ok' END AS status,
    n_rows
FROM expected FULL JOIN found USING (table_name, column_name) JOIN sizes USING (table_name)
