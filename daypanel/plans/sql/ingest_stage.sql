SELECT * EXCLUDE (record_rank) FROM ${capital_readings} WHERE record_rank <= 10
