SELECT model, (3 - grouping(continent) - grouping(region) - grouping(season))::INT AS depth,
    continent, region, season, count(*) AS n_rows,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM ${naive_forecasts}
WHERE side = 'test'
GROUP BY model, ROLLUP (continent, region, season)
