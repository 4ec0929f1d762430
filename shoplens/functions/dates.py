"""Date text handling.

The shop writes dates as ISO text and some rows hold other layouts, impossible
days or empty text. Every operator reads dates through :func:`iso_date`, which
accepts only ``yyyy-MM-dd`` naming a real calendar day and gives NULL for
anything else, so a malformed value can never be compared as a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "yyyy-MM-dd"


def iso_date(text: Column | str) -> Column:
    """Strict ISO day: a ``DateType`` value, or NULL when the text is anything else."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(col, ISO_DAY)


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` label of a date (NULL for a NULL date)."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(col, "yyyy-MM")


def month_index(day: Column | str) -> Column:
    """``12 * year + month`` of a date, for month arithmetic that ignores the day."""
    col = F.col(day) if isinstance(day, str) else day
    return F.year(col) * 12 + F.month(col)
