"""Text keys used to match risk descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other white space stay)."""
    return F.trim(_as_col(c), F.lit(" "))


# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, the non-breaking space included.

    A character-set trim, not a regular expression, so it runs at the speed of a plain
    ``trim``.
    """
    return F.trim(_as_col(c), F.lit(UNICODE_WHITE_SPACE))


def description_key(c: Column | str = "risk_description") -> Column:
    """Normalised description for duplicate review: Unicode-trimmed and lower-cased."""
    return F.lower(strip_unicode_space(c))
