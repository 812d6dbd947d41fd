SELECT received_at::DATE AS received_day, count(*) AS n_rows,
    count(DISTINCT report_id) AS n_reports,
    count(DISTINCT report_id) FILTER (withdrawn) AS n_withdrawn,
    count(DISTINCT report_id) FILTER (NOT withdrawn AND min_temp_c IS NULL) AS n_no_target,
    count(DISTINCT report_id) FILTER (city_name IS NULL OR date IS NULL) AS n_no_key,
    count(DISTINCT report_id) FILTER (received_at::DATE - date::DATE > 1) AS n_late,
    count(DISTINCT station_id) AS n_stations
FROM weather_feed
GROUP BY 1
