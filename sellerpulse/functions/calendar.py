"""The reporting calendar of one run, derived from its ``as_of`` date.

* assignment month: ``yyyyMM`` of ``as_of`` minus two days, the month whose
  account assignments credit both periods;
* prior cutoff: midnight of ``as_of`` minus one calendar month (clamped to the
  month's last day) minus one day; prior lines are kept strictly before it, so
  both periods cover the same days of their months;
* file stamp: ``yyyyMMdd`` of ``as_of``, used in detail file names.

Each rule exists twice: as a Python value for one run's parameters, and as a
Column expression for computing the calendar of many dates inside Spark.
"""

from __future__ import annotations

import calendar as _calendar
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _minus_one_month(day: _dt.date) -> _dt.date:
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    last = _calendar.monthrange(year, month)[1]
    return _dt.date(year, month, min(day.day, last))


def assignment_month(as_of: _dt.date) -> str:
    return (as_of - _dt.timedelta(days=2)).strftime("%Y%m")


def prior_cutoff(as_of: _dt.date) -> _dt.datetime:
    day = _minus_one_month(as_of) - _dt.timedelta(days=1)
    return _dt.datetime(day.year, day.month, day.day)


def file_stamp(as_of: _dt.date) -> str:
    return as_of.strftime("%Y%m%d")


def assignment_month_col(as_of: Column) -> Column:
    return F.date_format(F.date_sub(as_of, 2), "yyyyMM")


def prior_cutoff_col(as_of: Column) -> Column:
    # add_months clamps to the last day of a shorter month, as the rule requires.
    return F.date_sub(F.add_months(as_of, -1), 1).cast("timestamp_ntz")


def file_stamp_col(as_of: Column) -> Column:
    return F.date_format(as_of, "yyyyMMdd")
