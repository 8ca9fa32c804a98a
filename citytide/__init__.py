"""Spark pipelines for city feeds (crowds, air quality, weather, warnings and events), from raw responses to reports."""

__version__ = "0.1.0"
