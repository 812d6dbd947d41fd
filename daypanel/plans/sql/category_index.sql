WITH labels AS (
    UNPIVOT (SELECT year, city_name, season, region, continent FROM ${network_features})
    ON city_name, season, region, continent INTO NAME column_name VALUE label
), counted AS (
    SELECT column_name, label, count(*) FILTER (year < 2010) AS n_train,
        count(*) FILTER (year >= 2010) AS n_test, n_train > 0 AS seen
    FROM labels GROUP BY 1, 2
)
SELECT *,
    if(seen, row_number() OVER (w ORDER BY n_train DESC, label) - 1, sum(seen::INT) OVER w)::INT
        AS label_index,
    (sum(seen::INT) OVER w)::INT AS width
FROM counted
WINDOW w AS (PARTITION BY column_name)
