"""Date and time expressions.  Jobs run with the session zone set to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.numbers import _col

DATE_TEXT = "yyyy-MM-dd"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
# Load-date pattern of the retail report: day/full month name/year, 12-hour clock.
LOAD_DATE_TEXT = "dd/MMMM/yyyy hh:mm:ss"


def strict_date(c, fmt: str = DATE_TEXT) -> Column:
    """Text to a date in exactly ``fmt``; other forms and impossible dates give null."""
    return F.call_function("try_to_date", _col(c), F.lit(fmt))


def strict_timestamp(c, fmt: str = TIMESTAMP_TEXT) -> Column:
    """Text to a timestamp in exactly ``fmt``; unparseable text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def quarter_hour_label(ts) -> Column:
    """``HH:00 - HH:15`` ... ``HH:45 - HH:60`` of a timestamp's hour and minute."""
    ts = _col(ts)
    start = F.floor(F.minute(ts) / 15) * 15
    label = F.format_string("%02d:%02d - %02d:%02d", F.hour(ts), start, F.hour(ts), start + 15)
    return F.when(ts.isNotNull(), label)


def as_timestamp(value) -> Column:
    """A fixed instant as a timestamp literal (naive values are UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def as_date(value) -> Column:
    """A fixed date as a date literal."""
    if isinstance(value, str):
        return F.to_date(F.lit(value))
    return F.lit(value).cast("date")
