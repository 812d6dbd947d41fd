SELECT * FROM ${network_features} WHERE year < 2010
