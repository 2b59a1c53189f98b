"""Limits, profiles and predictions learned from historical data.

Every model is saved as small Parquet tables and applied as column expressions, so scoring needs
neither MLlib nor Python on the executors.
"""
