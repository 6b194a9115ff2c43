"""Blocking data quality rules and advisory anomaly checks."""
