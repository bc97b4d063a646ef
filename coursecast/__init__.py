"""Demand and revenue analytics for an online course catalog, on Apache Spark."""

__version__ = "0.1.0"
