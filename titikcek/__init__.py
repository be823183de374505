"""titikcek: location-quality checks for business registers on Apache Spark.

The library merges raw JSON deliveries into a string-typed register, checks
each ground-check (field survey) position against administrative boundary
polygons, flags records whose position is invalid or outside the mapped area,
and summarises and exports those anomalies. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

from titikcek.schema import REGISTER_COLUMNS, FLAG_COLUMN, LABEL_OK, LABEL_OUTSIDE, LABEL_INVALID

__all__ = ["REGISTER_COLUMNS", "FLAG_COLUMN", "LABEL_OK", "LABEL_OUTSIDE", "LABEL_INVALID"]
