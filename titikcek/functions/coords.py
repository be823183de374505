"""Parsing of typed coordinate text into doubles.

Field officers type coordinates by hand, so the text carries decimal commas,
spaces, dashes, ``NaN`` and the like. Spark's own cast accepts more than a
plain decimal (padding, ``NaN``, ``1.5d``), so every parser here first checks
the text against an explicit pattern and only then casts. Patterns close with
``\\z``, the true end of the text: ``$`` would let a final line break through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, ASCII digits, optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# The same with a comma allowed as the decimal point.
DECIMAL_OR_COMMA_PATTERN = r"^-?[0-9]+([.,][0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_coord(c: Column | str) -> Column:
    """Coordinate text to double; a comma may be the decimal point; other text gives null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_OR_COMMA_PATTERN), F.translate(c, ",", ".").try_cast("double"))


def parse_coord_lenient(c: Column | str) -> Column:
    """The export parser: the first comma becomes a dot, then a plain decimal or null.

    A second comma survives the replacement and fails the pattern, so this
    accepts exactly the text that :func:`parse_coord` accepts.
    """
    c = _col(c)
    replaced = F.regexp_replace(c, r"^([^,]*),", "$1.")
    return F.when(replaced.rlike(DECIMAL_PATTERN), replaced.try_cast("double"))


def strict_coord_is_bad(c: Column | str) -> Column:
    """True when the text is present but not a plain decimal (no comma allowed)."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(DECIMAL_PATTERN)


def parse_coord_strict(c: Column | str) -> Column:
    """Plain decimal text to double; null stays null. Callers fail on bad text first."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """GeoJSON Point geometry as a struct, longitude first."""
    return F.struct(
        F.lit("Point").alias("type"),
        F.array(_col(lon).cast("double"), _col(lat).cast("double")).alias("coordinates"),
    )


def in_lon_range(c: Column | str) -> Column:
    c = _col(c)
    return c.between(-180.0, 180.0)


def in_lat_range(c: Column | str) -> Column:
    c = _col(c)
    return c.between(-90.0, 90.0)
