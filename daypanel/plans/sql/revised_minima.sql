-- The daily minima of the archive once the feed has been merged into it.
SELECT station_id, city_name, date::DATE AS date, min(min_temp_c) AS min_temp_c
FROM ${archive_upsert}
WHERE city_name IS NOT NULL AND date IS NOT NULL AND min_temp_c IS NOT NULL
GROUP BY 1, 2, 3
