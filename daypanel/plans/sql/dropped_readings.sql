-- The readings that enriched_readings leaves out, by reason.
SELECT count(*) FILTER (min_temp_c IS NULL) AS no_target,
    count(min_temp_c) FILTER (known IS NULL) AS no_register_entry
FROM daily_weather
LEFT JOIN (
    SELECT DISTINCT station_id, city_name, true AS known FROM cities JOIN countries USING (iso3)
) USING (station_id, city_name)
