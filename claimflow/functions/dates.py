"""Date column helpers: ages, year shifts and epoch milliseconds.

All of them are native expressions, so they stay inside whole-stage code
generation and give the same answer in every session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def as_date_col(value: Column | dt.date | str) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_at(dob: Column | str, reference: Column | dt.date | str) -> Column:
    """Completed years from ``dob`` to ``reference``.

    Year difference, minus one when the reference's (month, day) comes before
    the birth's, so a 29 February birth turns a year older on 1 March in
    common years. NULL when the birth date is unknown or after the reference.
    """
    dob = F.col(dob) if isinstance(dob, str) else dob
    ref = as_date_col(reference)
    before_birthday = (F.month(ref) < F.month(dob)) | (
        (F.month(ref) == F.month(dob)) & (F.dayofmonth(ref) < F.dayofmonth(dob)))
    years = F.year(ref) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)
    return F.when(dob.isNotNull() & (dob <= ref), years.cast("int"))


def years_before(date: Column | dt.date | str, years: int) -> Column:
    """The same month and day ``years`` earlier; 29 February becomes the 28th."""
    return F.add_months(as_date_col(date), -12 * years)


def to_epoch_millis(date: Column) -> Column:
    """Milliseconds from the epoch to the date's midnight UTC."""
    return F.unix_date(date).cast("long") * F.lit(MILLIS_PER_DAY)


def from_epoch_millis(millis: Column) -> Column:
    """The UTC calendar date holding an epoch-millisecond instant."""
    days = ((millis - F.pmod(millis, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_text(date: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(date, "yyyy-MM-dd")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def month_index(date: Column) -> Column:
    """Months since year 0, for month arithmetic that ignores the day."""
    return F.year(date) * 12 + F.month(date)
