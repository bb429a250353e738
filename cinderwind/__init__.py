"""Spark jobs for satellite fire detections and daily weather-station reports."""

__version__ = "0.1.0"
