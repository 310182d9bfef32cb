"""Strict parsing of typed dates.

Users type dates into spreadsheets and account forms.  Only ``year-month-day`` with a
four-digit year and one- or two-digit month and day is accepted; anything else,
including impossible calendar dates, becomes NULL instead of failing the job
(Spark's ANSI mode would otherwise raise on the first bad value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, nothing around them.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def strict_ymd_date(c: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text to a date; NULL for other layouts or impossible dates."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d")).otherwise(F.lit(None).cast("date"))
