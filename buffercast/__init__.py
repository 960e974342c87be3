"""Treasury cash-buffer analytics on Spark: feeds, features, forecasts, alerts and stress."""

__version__ = "0.1.2"
