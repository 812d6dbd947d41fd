WITH winners AS ${winning_reports}
SELECT station_id, city_name, date, season, min_temp_c, avg_temp_c, max_temp_c,
    'kept' AS origin, NULL::BIGINT AS report_id
FROM daily_weather ANTI JOIN winners USING (station_id, city_name, date)
UNION ALL
SELECT station_id, city_name, date, season, min_temp_c, avg_temp_c, max_temp_c,
    if(
        EXISTS (
            FROM daily_weather w
            WHERE w.station_id = r.station_id AND w.city_name = r.city_name AND w.date = r.date
        ),
        'updated', 'inserted'
    ),
    report_id
FROM winners r
WHERE NOT withdrawn
