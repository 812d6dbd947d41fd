SELECT * FROM ${network_features} f
SEMI JOIN (
    FROM ${daily_minima}
    QUALIFY row_number() OVER (PARTITION BY station_id, city_name ORDER BY date) > 30
) warmed_up USING (station_id, city_name, date)
