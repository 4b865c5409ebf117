"""Date parsing for the mixed formats found in status exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropscope.functions.text import ColumnOrName, strip

# Accepted change-date layouts, tried in order after stripping.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_change_date(c: ColumnOrName) -> Column:
    """Read ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (date part; the seconds may
    have a fraction) or ``dd/MM/yyyy``; any other text, an impossible date or
    null gives null."""
    text = strip(c)
    return (
        F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(_ISO_DATETIME),
              F.to_date(F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(text.rlike(_DAY_FIRST), F.try_to_date(text, "dd/MM/yyyy"))
    )


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / MICROS_PER_DAY).cast("int"))


def day_start_micros(d: ColumnOrName) -> Column:
    """Microseconds since the epoch at UTC midnight starting date ``d``."""
    col = F.col(d) if isinstance(d, str) else d
    return F.unix_date(col).cast("long") * MICROS_PER_DAY


def whole_days_between(d: ColumnOrName, ts: ColumnOrName) -> Column:
    """Whole days from the start (UTC) of date ``d`` to timestamp ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((F.unix_micros(col) - day_start_micros(d)) / MICROS_PER_DAY).cast("int")
