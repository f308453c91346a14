"""Spark-native jobs that place public contract obligations on congressional districts.

The package ingests yearly contract archives, standardizes recipient addresses, geocodes
them incrementally with ranked fallbacks, assigns points to district polygons and
summarizes obligations by district, agency, vendor and committee.
"""

__all__ = ["schemas", "session"]
