"""Product metrics, retention reports and anomaly alerts for an app with a news feed and a messenger."""

__version__ = "0.1.0"
