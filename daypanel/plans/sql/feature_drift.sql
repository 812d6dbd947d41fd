WITH cells AS (
    SELECT continent, year, feature, round(value, 6) AS value FROM ${temperature_features}
), samples AS (
    SELECT continent, year, feature, value, false AS trained FROM cells WHERE year >= 2010
    UNION ALL
    SELECT continent, later.year, feature, value, true
    FROM cells JOIN (SELECT DISTINCT continent, year FROM cells WHERE year >= 2010) later
        USING (continent)
    WHERE cells.year < 2010
), shares AS (
    SELECT *,
        sum(trained::INT) OVER so_far / sum(trained::INT) OVER whole AS of_train,
        sum(1 - trained::INT) OVER so_far / sum(1 - trained::INT) OVER whole AS of_year
    FROM samples
    WINDOW whole AS (PARTITION BY continent, year, feature), so_far AS (whole ORDER BY value)
)
SELECT continent, year, feature,
    count(*) FILTER (trained) AS n_train, count(*) FILTER (NOT trained) AS n_year,
    avg(value) FILTER (NOT trained) - avg(value) FILTER (trained) AS mean_shift,
    max(abs(of_year - of_train)) AS ks_distance
FROM shares
GROUP BY 1, 2, 3
HAVING n_train > 0
