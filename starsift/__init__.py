"""Cleaning, auditing and analysis of business-review data on Apache Spark."""

__version__ = "0.1.0"
