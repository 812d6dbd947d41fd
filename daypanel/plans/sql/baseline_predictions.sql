SELECT station_id, city_name, date, model, side, min_temp_c, prediction, error
FROM ${naive_forecasts}
