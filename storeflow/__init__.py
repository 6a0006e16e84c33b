"""Warehouse loads, reports, forecasts and customer scoring for a store chain, on Apache Spark."""

__version__ = "0.1.0"
