"""Feature encoding, training, tuning and evaluation of forecast models."""
