"""Column names shared across jobs."""

# A time series is identified by its station and city name.
SERIES_KEY = ("station_id", "city_name")
READING_KEY = (*SERIES_KEY, "date")

TARGET = "min_temp_c"
TEMPERATURE_COLUMNS = (TARGET, "avg_temp_c", "max_temp_c")
READING_VALUE_COLUMNS = ("season", *TEMPERATURE_COLUMNS)
READING_COLUMNS = (*READING_KEY, *READING_VALUE_COLUMNS)

# Columns joined onto readings from the reference tables, and the subset used as model features.
GEOGRAPHY_COLUMNS = ("latitude", "longitude", "iso3", "region", "continent")
LOCATION_FEATURES = ("latitude", "longitude", "region", "continent")

# Feature columns. The names are fixed regardless of the configured lags and window sizes.
CALENDAR_FEATURES = ("year", "month", "day")
LAG_FEATURES = ("prev_day_min_temp", "prev_day_avg_temp", "prev_day_max_temp")
ROLLING_FEATURES = ("rolling_7d_min_temp", "rolling_30d_min_temp")
TREND_FEATURE = "temp_trend"
HISTORY_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES, TREND_FEATURE)
PREVIOUS_MIN, PREVIOUS_AVG, PREVIOUS_MAX = LAG_FEATURES
SHORT_MEAN, LONG_MEAN = ROLLING_FEATURES

# Flags indicating whether each rolling mean has a complete window.
FULL_WINDOW_FLAGS = ("full_7", "full_30")

# Model inputs, in feature vector order.
NUMERIC_FEATURES = ("latitude", "longitude", *CALENDAR_FEATURES, *HISTORY_FEATURES)
CATEGORICAL_FEATURES = ("city_name", "season", "region", "continent")
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Feature table columns. The same-day mean and maximum are excluded to prevent target leakage.
FEATURE_TABLE_COLUMNS = (
    "city_name",
    "date",
    "season",
    *LOCATION_FEATURES,
    *CALENDAR_FEATURES,
    *HISTORY_FEATURES,
    TARGET,
)

TRAIN, TEST = "train", "test"
