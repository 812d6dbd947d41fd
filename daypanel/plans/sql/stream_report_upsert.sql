SELECT station_id, city_name, date, season, min_temp_c, avg_temp_c, max_temp_c, report_id,
    received_at
FROM ${winning_reports}
WHERE NOT withdrawn
