"""Operators on rating, factor and log tables."""
