-- The distinct counts that approx_reporting_stations estimates.
SELECT period, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
    count(DISTINCT (station_id, date::DATE)) AS n_station_days
FROM daily_weather, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) periods(period)
WHERE date IS NOT NULL AND min_temp_c IS NOT NULL
GROUP BY period
