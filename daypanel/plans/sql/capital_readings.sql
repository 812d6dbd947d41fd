-- The cleaned and enriched readings of all capital series, with the rank of their series.
SELECT r.* EXCLUDE (capital), record_rank
FROM ${joined_readings} r JOIN ${capital_record_ranking} c USING (station_id, city_name)
WHERE min_temp_c IS NOT NULL
