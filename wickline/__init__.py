"""Wickline: ingestion, resampling and analysis of foreign-exchange price bars on Apache Spark."""

from wickline.schema import DAILY, DELIVERED, HOURLY, MINUTELY, Series

__all__ = ["DAILY", "DELIVERED", "HOURLY", "MINUTELY", "Series"]
__version__ = "0.1.0"
