-- Least squares in two steps: regress on the cosine, then what is left on what is left of the sine.
WITH terms AS (
    SELECT station_id, city_name, min_temp_c AS y,
        2 * pi() * (date - DATE '2000-01-01') / 365.25 AS x, cos(x) AS c, sin(x) AS s
    FROM ${daily_minima}
    QUALIFY count(*) OVER (PARTITION BY station_id, city_name) >= 365
), rests AS (
    SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY station_id, city_name) AS s_rest
    FROM terms
), sines AS (
    SELECT *, regr_slope(y, s_rest) OVER (PARTITION BY station_id, city_name) AS b FROM rests
), fitted AS (
    SELECT *, regr_slope(y - b * s, c) OVER w AS a, regr_intercept(y - b * s, c) OVER w AS level
    FROM sines WINDOW w AS (PARTITION BY station_id, city_name)
)
SELECT station_id, city_name, count(*) AS n_days, any_value(level) AS mean_level,
    any_value(a) AS cos_coef, any_value(b) AS sin_coef, any_value(sqrt(a * a + b * b)) AS amplitude,
    sqrt(avg((y - level - a * c - b * s) ** 2)) AS rmse
FROM fitted
GROUP BY 1, 2
