"""Spatial analysis of incidents: hotspots, heatmaps, near repeats and patrol posts.

Rows with missing or invalid coordinates are excluded.
"""
