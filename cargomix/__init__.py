"""Product shares, trends and forecasts for origin-destination cargo routes, on Spark."""

__version__ = "0.2.0"
