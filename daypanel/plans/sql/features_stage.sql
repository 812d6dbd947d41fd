SELECT * EXCLUDE (station_id), if(year < 2010, 'train', 'test') AS side
FROM ${cohort_history}
WHERE COLUMNS(*) IS NOT NULL
