-- The export must come back exactly as it went out.
SELECT * FROM ${network_features}
