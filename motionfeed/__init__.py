"""Streaming ETL and analytics for motion-sensor readings, built on PySpark."""

__version__ = "0.1.0"
