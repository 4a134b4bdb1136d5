"""Earthquake pipelines: GeoJSON feed polling, alerting, counts per location and event analytics."""
