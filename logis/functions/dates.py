"""Date column expressions: strict parsing of landed date strings and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logis.functions.text import col_of

ISO_DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LOOSE_ISO_DAY = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def strict_date(c: Column | str) -> Column:
    """`yyyy-MM-dd` text as a date; NULL for other shapes and impossible days."""
    s = col_of(c)
    return F.when(s.rlike(ISO_DAY), F.try_to_date(s, "yyyy-MM-dd"))


def loose_date(c: Column | str) -> Column:
    """`yyyy-M-d` text (one or two digit month and day) as a date, else NULL."""
    s = col_of(c)
    return F.when(s.rlike(LOOSE_ISO_DAY), F.try_to_date(s, "yyyy-M-d"))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")
