"""Calendar helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_month_end(d: Column) -> Column:
    """Last Monday-Friday date of the month holding ``d`` (no holidays)."""
    last = F.last_day(d)
    dow = F.dayofweek(last)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_sub(last, 1)).when(dow == 1, F.date_sub(last, 2)).otherwise(last)


def month_column_date(name: Column) -> Column:
    """First day of the month encoded in a ``mYYYY_MM`` column name."""
    return F.to_date(F.regexp_replace(F.substring(name, 2, 7), "_", "-"), "yyyy-MM")
