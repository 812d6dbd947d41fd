WITH names AS (
    SELECT unnest([
        'latitude', 'longitude', 'year', 'month', 'day',
        'prev_day_min_temp', 'prev_day_avg_temp', 'prev_day_max_temp',
        'rolling_7d_min_temp', 'rolling_30d_min_temp', 'temp_trend', 'min_temp_c'
    ]) AS feature
), cells AS (
    UNPIVOT (SELECT * EXCLUDE (season, region, continent) FROM ${network_features}
        WHERE year < 2010)
    ON COLUMNS(* EXCLUDE (station_id, city_name, date))::DOUBLE INTO NAME feature VALUE value
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (station_id, city_name, date)
    WHERE a.feature < b.feature
    GROUP BY 1, 2
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n_rows, correlation
FROM names a JOIN names b ON a.feature < b.feature
LEFT JOIN measured m ON m.feature_a = a.feature AND m.feature_b = b.feature
