-- The network's history features and its target, with one row for each value.
UNPIVOT ${network_features}
ON prev_day_min_temp, prev_day_avg_temp, prev_day_max_temp,
    rolling_7d_min_temp, rolling_30d_min_temp, temp_trend, min_temp_c
INTO NAME feature VALUE value
