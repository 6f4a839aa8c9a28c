"""Anomaly detection, root cause analysis and alert tuning."""
