"""Date and period expressions.

A *period* is the first day of a calendar month (``DateType``). Month-start and
month-end stamps of the same month therefore meet on one key; the month's last
day is produced only for output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text date layouts accepted by file and prediction readers, tried in order.
DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy", "yyyy-MM"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: str | Column, formats: list[str] | None = None) -> Column:
    """Parse text with the first layout that fits; null when none does."""
    t = _col(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)).cast("date") for f in (formats or DATE_FORMATS)])


def period_of(ts: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_end(period: str | Column) -> Column:
    return F.last_day(_col(period))


def month_label(period: str | Column) -> Column:
    """``yyyy-MM`` text of a period."""
    return F.date_format(_col(period), "yyyy-MM")


def iso_date(d: str | Column) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def sdmx_period(text: str | Column) -> Column:
    """Period of an SDMX ``@TIME_PERIOD``: ``yyyy-MM``, ``yyyy`` or ``yyyy-Qn``."""
    t = F.trim(_col(text))
    quarter = F.regexp_extract(t, r"^(\d{4})-Q([1-4])$", 2)
    year = F.regexp_extract(t, r"^(\d{4})", 1)
    return (
        F.when(quarter != "", F.make_date(year.cast("int"), (quarter.cast("int") - 1) * 3 + 1, F.lit(1)))
        .when(t.rlike(r"^\d{4}-\d{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM")).cast("date"))
        .when(t.rlike(r"^\d{4}$"), F.make_date(year.cast("int"), F.lit(1), F.lit(1)))
    )


def calendar_columns(period: str | Column = "period") -> list[Column]:
    """``YEAR``, ``MONTH``, ``QUARTER`` of a period as integers."""
    p = _col(period)
    return [
        F.year(p).cast("int").alias("YEAR"),
        F.month(p).cast("int").alias("MONTH"),
        F.quarter(p).cast("int").alias("QUARTER"),
    ]


def cyclical_month(month: str | Column = "MONTH") -> list[Column]:
    """Sine and cosine of ``2 pi month / 12``; ``+ 0.0`` turns a negative zero into zero."""
    angle = F.lit(2.0 * math.pi) * _col(month).cast("double") / F.lit(12.0)
    return [(F.sin(angle) + F.lit(0.0)).alias("MONTH_SIN"), (F.cos(angle) + F.lit(0.0)).alias("MONTH_COS")]
