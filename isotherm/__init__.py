"""Temperature history, live weather and service-log analytics on Apache Spark."""

__version__ = "0.1.0"
