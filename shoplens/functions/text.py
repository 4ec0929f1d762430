"""Text keys used to compare labels and names.

Spark's ``trim`` removes only the space character, which is the rule the shop's
checks were written against: a tab-padded name stays a different key. The
looser keys strip and collapse every kind of Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
_INNER_WHITESPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def fold_key(c: Column | str) -> Column:
    """Lower-case (all of Unicode) and strip leading and trailing spaces."""
    return F.trim(F.lower(_col(c)))


def strip_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def loose_name_key(c: Column | str) -> Column:
    """Lower-case, collapse inner white-space runs to one space, strip the edges."""
    collapsed = F.regexp_replace(F.lower(_col(c)), _INNER_WHITESPACE, " ")
    return F.trim(collapsed)
