"""Spatial joins, searches and geometry operations on DataFrames of planar points, lines and polygons."""
