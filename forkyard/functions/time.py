"""Timestamp helpers that stay in ``timestamp_ntz`` and never consult the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkyard.schemas import NTZ

# Upper bound of an open Type 2 version and lower bound of a dimension's first
# version when no better date is known.
OPEN_END = dt.datetime(2099, 12, 31, 0, 0, 0)
HISTORY_START = dt.datetime(2022, 1, 1, 0, 0, 0)

# How order dates are written as text in loyalty events and staged documents.
SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT = "HH:mm:ss.SSSSSS"


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, built from its text so that neither the Python
    process's nor the session's time zone can shift it."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast(NTZ)


def literal_like(value, data_type) -> Column:
    """A literal of ``data_type``; timestamps without zone go through :func:`ntz`."""
    if isinstance(value, dt.datetime) and data_type == NTZ:
        return ntz(value)
    return F.lit(value).cast(data_type)


def to_second(col: Column | str) -> Column:
    """Drop the sub-second part of a ``timestamp_ntz`` (truncation, not rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    sec = F.extract(F.lit("SECOND"), c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec - F.floor(sec))


def second_text(col: Column | str) -> Column:
    """The timestamp written ``yyyy-MM-dd HH:mm:ss`` (fraction dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, SECOND_TEXT)


def calendar_parts(col: Column | str) -> dict[str, Column]:
    """Year, month, day (smallint), time text and date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        "year": F.year(c).cast("smallint"),
        "month": F.month(c).cast("smallint"),
        "day": F.dayofmonth(c).cast("smallint"),
        "time": F.date_format(c, TIME_TEXT),
        "date": F.to_date(c),
    }
