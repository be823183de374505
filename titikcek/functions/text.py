"""Text functions: industry code, output names and area codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space in names and activity text: the ASCII
# controls tab to carriage return, the file/group/record/unit separators, the
# space, next-line, no-break space and the Unicode space separators, line and
# paragraph separators.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_WS = f"[{WHITESPACE_CLASS}]"
_NON_WS = f"[^{WHITESPACE_CLASS}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def python_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (the full Unicode set, not only spaces)."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def extract_kbli(c: Column | str) -> Column:
    """Industry (KBLI) code from activity text.

    Takes the first ``KBLI:`` (upper case) followed by optional white space and
    a run of non-white-space characters; strips trailing ``]`` and then
    trailing ``,`` in that order, so ``47111],`` keeps its bracket. Empty,
    ``-``, no match or null text give null.
    """
    raw = F.regexp_extract(_col(c), f"KBLI:{_WS}*({_NON_WS}+)", 1)
    code = F.regexp_replace(F.regexp_replace(raw, r"\]+$", ""), r",+$", "")
    return F.when(_col(c).isNotNull() & (code != "") & (code != "-"), code)


def clean_name(c: Column | str) -> Column:
    """Name with everything but letters, digits, underscore, white space and hyphen removed, then stripped."""
    kept = F.regexp_replace(_col(c), f"[^\\p{{L}}\\p{{N}}_{WHITESPACE_CLASS}-]", "")
    return python_strip(kept)


def district_file_name(prefix: str, code: Column | str, name: Column | str) -> Column:
    """``<prefix><code>_<clean name>``; a null code is written as empty text."""
    return F.concat(F.lit(prefix), F.coalesce(_col(code), F.lit("")), F.lit("_"), clean_name(name))


def village_id(idsls: Column | str) -> Column:
    """Village code of a boundary feature: the first ten characters of its id.

    A null id becomes the text ``None`` (so it still takes part in joins, as
    a stringified missing value does).
    """
    return F.substring(F.coalesce(_col(idsls), F.lit("None")), 1, 10)
