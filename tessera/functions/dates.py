"""Date parsing and period alignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: Column | str) -> Column:
    """Strict ``YYYY-MM-DD`` text to DATE; anything else (other layouts, impossible days) is null."""
    c = _c(col)
    # A cast takes further layouts but parses several times faster than a date pattern.
    return F.when(c.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def compact_date_text(col: Column | str) -> Column:
    """Decimal digits of an integer date, left-padded with zeros to 8 if shorter (never cut)."""
    s = _c(col).cast("string")
    return F.when(F.length(s) < 8, F.lpad(s, 8, "0")).otherwise(s)


def parse_compact_date(col: Column | str) -> Column:
    """Integer ``YYYYMMDD`` to DATE; invalid calendar days and values of under eight digits are null."""
    text = compact_date_text(col)
    parts = [F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2)]
    return F.when(text.rlike(r"^[1-9][0-9]{7}\z"), F.concat(*parts).try_cast("date"))


def month_start(col: Column | str) -> Column:
    """First day of the month of a DATE (``floor`` alignment)."""
    return F.trunc(_c(col), "month")


def month_ceil(col: Column | str) -> Column:
    """The 1st stays; any other day moves to the 1st of the next month."""
    c = _c(col)
    start = F.trunc(c, "month")
    return F.when(c == start, start).otherwise(F.add_months(start, 1))


def utc_date(col: Column | str) -> Column:
    """UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))
