"""Leakage-free features, forecasts and data quality audits for daily station readings in PySpark."""

__version__ = "0.1.0"
