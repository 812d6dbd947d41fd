SELECT * EXCLUDE (capital), coalesce(capital = city_name, false) AS is_capital,
    year(date)::INT AS year
FROM ${joined_readings}
WHERE min_temp_c IS NOT NULL
