"""Birth date parsing, completed years and ten-year age bands."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from masque.schemas import UNKNOWN_AGE

# Exactly Y-M-D: four-digit year, one- or two-digit month and day, nothing else.
BIRTHDAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def as_of_column(as_of: str | _dt.date | Column | None) -> Column:
    """A date column for ``as_of``; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def parse_birthday(value: Column) -> Column:
    """Parse ``yyyy-M-d`` strictly; NULL for anything else.

    ``try_to_date`` rejects impossible days such as 30 February but accepts a
    year ``0000``, so the shape is checked by pattern and the year must be
    at least 1.
    """
    shaped = value.rlike(BIRTHDAY_PATTERN) & (F.substring(value, 1, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(value, "yyyy-M-d"))


def age_years(value: Column, as_of=None) -> Column:
    """Completed years between the parsed birth date and ``as_of``.

    A 29 February birthday completes its year on 1 March in common years;
    future dates give negative ages; unparseable input gives NULL.
    """
    born = parse_birthday(value)
    ref = as_of_column(as_of)
    before_birthday = (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(born) * 100 + F.dayofmonth(born))
    return (F.year(ref) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def band_label(age: Column) -> Column:
    """``[lo-hi]`` with ``lo = floor(age / 10) * 10``; ``[unknown]`` for NULL."""
    lo = F.floor(age / F.lit(10)) * 10
    label = F.concat(F.lit("["), lo.cast("string"), F.lit("-"), (lo + 10).cast("string"), F.lit("]"))
    return F.coalesce(label, F.lit(UNKNOWN_AGE))


def age_band(value: Column, as_of=None) -> Column:
    """Ten-year age band of a raw birth-date string, half-open: 30 is ``[30-40]``."""
    return band_label(age_years(value, as_of))
