-- The network's model table, once for each naive forecast.
SELECT *, prediction - min_temp_c AS error, if(year < 2010, 'train', 'test') AS side
FROM (
    SELECT *, unnest(['Persistence_min', 'Persistence_avg', 'Rolling_7d_mean']) AS model,
        unnest([prev_day_min_temp, prev_day_avg_temp, rolling_7d_min_temp]) AS prediction
    FROM ${network_features}
)
