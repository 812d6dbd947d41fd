WITH minima AS (
    SELECT station_id, city_name, date::DATE AS date, min(min_temp_c) AS minimum
    FROM ${stream_report_upsert} WHERE min_temp_c IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT d.date, count(*) AS n_series, avg(p.minimum - d.minimum) AS bias,
    avg(abs(p.minimum - d.minimum)) AS mae, sqrt(avg((p.minimum - d.minimum) ** 2)) AS rmse
FROM minima d
JOIN minima p ON p.station_id = d.station_id AND p.city_name = d.city_name AND p.date = d.date - 1
GROUP BY 1
