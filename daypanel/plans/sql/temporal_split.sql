WITH sided AS (
    SELECT *,
        CASE WHEN date IS NULL THEN 'undated' WHEN year(date) < 2010 THEN 'train' ELSE 'test' END
            AS side
    FROM daily_weather WHERE min_temp_c IS NOT NULL
), marked AS (
    SELECT *, count(DISTINCT side) OVER (PARTITION BY station_id, city_name) AS n_sides FROM sided
)
SELECT side, count(station_id) AS n_rows,
    CASE WHEN side <> 'undated'
        THEN count(station_id) / nullif((SELECT count(date) FROM sided), 0) END AS share,
    min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT (station_id, city_name)) FILTER (n_sides > 0) AS n_series,
    count(DISTINCT (station_id, city_name)) FILTER (n_sides = 1) AS n_series_only
FROM (VALUES ('train'), ('test'), ('undated')) sides (side) LEFT JOIN marked USING (side)
GROUP BY side
