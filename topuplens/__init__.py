"""Monitoring and analytics for phone recharge logs, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
