"""Percentages as the reports show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_percent(count: Column, total: Column) -> Column:
    """``count * 100 / total`` in double precision, rounded to 2 places.

    Halves round away from zero.  Rounding ``x * 100`` to an integer and
    dividing by 100 follows the usual SQL engines' ``ROUND(x, 2)``; a zero or
    NULL total gives NULL.
    """
    ratio = F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))
    return F.round(ratio * F.lit(100.0), 0) / F.lit(100.0)
