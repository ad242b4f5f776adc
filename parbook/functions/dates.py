"""Date and time expressions.

Landed files carry dates as text in several shapes. Each reader below accepts
exactly one family of shapes and turns everything else into NULL, so a bad cell
never fails a distributed job; strict loads count the NULLs they create instead.

Every expression here is independent of ``spark.sql.session.timeZone``: UTC days
are derived from epoch microseconds, never from the session's local calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, optionally followed by a time part after a space or 'T'.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}([.]\d+)?)?( ?(Z|[+-]\d{2}:?\d{2}))?)?\z"
# Month/day/year with one- or two-digit month and day and a four-digit year.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text, alone or with a time part, as a DATE; anything else NULL.

    Impossible calendar dates (``2023-02-30``) are NULL as well.
    """
    t = _col(text)
    return F.when(
        t.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    )


def us_date(text: Column | str) -> Column:
    """Month/day/year text (``2/5/2022``, ``02/05/2022``) as a DATE; anything else NULL.

    ISO text, day-first text that is not a real month/day/year date, impossible
    dates (``6/31/2023``), blanks and NULL all give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def loan_date(text: Column | str) -> Column:
    """Release or maturity date text: ISO (with optional time part) or month/day/year."""
    t = _col(text)
    return F.coalesce(iso_date(t), us_date(t))


def unreadable(text: Column | str, parsed: Column) -> Column:
    """True when a date cell holds text (not NULL, not '') that did not parse."""
    t = _col(text)
    return t.isNotNull() & (t != "") & parsed.isNull()


def as_of_instant(as_of: dt.datetime | dt.date | str | None = None) -> dt.datetime:
    """Normalise a reporting moment to an aware UTC datetime.

    Naive datetimes and ISO strings without an offset are read as UTC; a bare date
    means midnight UTC; ``None`` means now.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def as_of_day(as_of: dt.datetime) -> dt.date:
    """The UTC calendar day of a reporting moment: the strict cut-off for 'due' and 'paid'."""
    return as_of_instant(as_of).date()


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def days_since(day: Column | str, as_of: dt.datetime) -> Column:
    """Signed fractional days from midnight UTC starting ``day`` to the moment ``as_of``."""
    instant = as_of_instant(as_of)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    as_of_days = (instant - epoch) / dt.timedelta(microseconds=1) / MICROS_PER_DAY
    return F.lit(as_of_days) - F.unix_date(_col(day)).cast("double")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def before_as_of(day: Column | str, as_of: dt.datetime) -> Column:
    """True for dates strictly before the reporting day; NULL dates are never before it."""
    return _col(day) < F.lit(as_of_day(as_of))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month holding ``day``."""
    return F.trunc(_col(day), "month")
