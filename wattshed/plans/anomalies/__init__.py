"""Anomaly detection in sensor time series."""
