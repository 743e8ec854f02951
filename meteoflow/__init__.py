"""meteoflow: Spark jobs for weather-station observations and their metadata.

The library turns landed observation files, monthly station and sensor
metadata, directory listings and the stored registries into typed readings,
time-series points, station and element dimensions and quality reports.
Every job is a DataFrame transformation; sinks and streams sit on top.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
