"""Column functions: coordinate parsing, code extraction, names and distances."""

from titikcek.functions.coords import (
    DECIMAL_PATTERN, DECIMAL_OR_COMMA_PATTERN, parse_coord, parse_coord_lenient,
    parse_coord_strict, strict_coord_is_bad, make_point, in_lon_range, in_lat_range,
)
from titikcek.functions.text import (
    extract_kbli, clean_name, district_file_name, village_id, python_strip, WHITESPACE_CLASS,
)

__all__ = [
    "DECIMAL_PATTERN", "DECIMAL_OR_COMMA_PATTERN", "parse_coord", "parse_coord_lenient",
    "parse_coord_strict", "strict_coord_is_bad", "make_point", "in_lon_range", "in_lat_range",
    "extract_kbli", "clean_name", "district_file_name", "village_id", "python_strip",
    "WHITESPACE_CLASS",
]
