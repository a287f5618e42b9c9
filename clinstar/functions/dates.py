"""Date expressions shared by the dimensions, the fact and the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column) -> Column:
    """The integer ``yyyymmdd`` of a date or timestamp, time of day ignored."""
    d = F.to_date(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(col: Column) -> Column:
    """The date named by an integer ``yyyymmdd`` key (NULL for impossible days)."""
    return F.try_to_date(F.lpad(col.cast("string"), 8, "0"), "yyyyMMdd")


def completed_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years completed from ``birth`` to ``as_of``.

    A birthday counts once its month and day are reached, so a person born
    on 29 February completes a year on 1 March in years without that day.
    Births after ``as_of`` give a negative number.
    """
    ref = F.lit(as_of)
    not_reached = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth))
    )
    return F.year(ref) - F.year(birth) - F.when(not_reached, 1).otherwise(0)


def age_group(birth: Column, as_of: dt.date) -> Column:
    """Child under 18, Adult under 65, otherwise Senior (an unknown birth is Senior)."""
    years = completed_years(birth, as_of)
    return (
        F.when(years < 18, F.lit("Child"))
        .when(years < 65, F.lit("Adult"))
        .otherwise(F.lit("Senior"))
    )
