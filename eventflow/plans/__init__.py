"""Whole jobs over stored tables: records, posts, graphs, sketches, models."""
