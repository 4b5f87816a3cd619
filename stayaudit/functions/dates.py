"""Date readings shared by every booking and weather computation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A readable date: four-digit year, then optionally a one- or two-digit month
# and day, with nothing else once surrounding white space is removed.
DATE_TEXT_PATTERN = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?\z"
# A date written exactly as yyyy-MM-dd.
STANDARD_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_date(c: Column | str) -> Column:
    """Read a stored check-in or check-out text as a date, or null.

    The text reads when, with surrounding white space removed, it is
    year-month-day with a four-digit year and one- or two-digit month and day
    naming a real day; a bare year or year-month reads as its first day.
    Anything else (``n/a``, ``2016/03/05``, ``31.12.2016``, ``2016-02-30``)
    reads as null. A column that is already a date passes through.

    Matching patterns takes far longer than reading a date, so a text laid out as
    yyyy-MM-dd is read without; the cast itself rejects all but digits in it.
    """
    c = F.col(c) if isinstance(c, str) else c
    given = c.cast("string")
    usual = (F.length(given) == 10) & (F.substring(given, 5, 1) == "-") & (F.substring(given, 8, 1) == "-") & F.substring(given, 10, 1).between("0", "9")
    text = strip_ws(given)
    return F.when(usual, given.try_cast("date")).when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def is_standard_date_text(c: Column | str) -> Column:
    """True when the text is exactly ten characters of yyyy-MM-dd."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(STANDARD_DATE_PATTERN)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_after(d: Column | str) -> Column:
    """The timestamp of the UTC midnight that ends day ``d``."""
    d = F.col(d) if isinstance(d, str) else d
    return F.timestamp_micros((F.unix_date(d).cast("long") + 1) * F.lit(MICROS_PER_DAY))


def weather_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date named by integer year, month and day fields, or null if none."""
    y, m, d = (F.col(x) if isinstance(x, str) else x for x in (year, month, day))
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, text.try_cast("date"))
