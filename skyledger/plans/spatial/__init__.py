"""Spatial analysis: neighbouring cities, maps and moving weather systems."""
