"""Wall-clock timestamp parsing and calendar parts.

Timestamps in the order feed are zone-less text of the form
``yyyy-MM-dd HH:mm:ss``.  They are parsed into ``TIMESTAMP_NTZ`` so that no
session time zone ever shifts them: a strict regular expression admits only
that exact shape, and ``try_cast`` rejects impossible dates (30 February,
hour 24) with NULL instead of failing the query under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shape of a wall-clock time; seconds above 59 are not admitted.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into TIMESTAMP_NTZ, else NULL.

    Slashes, fractional seconds, padding, empty text and impossible dates all
    give NULL.  The regular expression admits only the exact shape; the
    ``try_cast`` then uses Spark's fast built-in timestamp parser, which
    rejects impossible dates and hours.  The result does not depend on
    ``spark.sql.session.timeZone``.
    """
    c = _col(text)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def is_wallclock(text: Column | str) -> Column:
    """True when the text is exactly a valid ``yyyy-MM-dd HH:mm:ss`` time."""
    return parse_wallclock(text).isNotNull()


def month_day_year(day: Column | str) -> Column:
    """Format a date as ``Mar-05-2024`` (English month, two-digit day).

    Formatting a DATE (midnight) keeps the calendar day whatever the session
    zone, unlike formatting the zone-less timestamp itself.
    """
    return F.date_format(F.to_date(_col(day)), "MMM-dd-yyyy")


def wallclock_text(ts: Column | str) -> Column:
    """Render a zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text.

    Casting TIMESTAMP_NTZ to string does not consult the session zone, while
    ``date_format`` and ``date_trunc`` do; the text is cut to whole seconds.
    """
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def next_sunday(day: Column | str) -> Column:
    """First Sunday strictly after the date (a Sunday maps to the next one)."""
    return F.next_day(F.to_date(_col(day)), "Sunday")


def calendar_columns(ts: Column | str, prefix: str = "order") -> dict[str, Column]:
    """Calendar parts of a zone-less timestamp, keyed by output column name.

    ``{prefix}_week`` is the ISO-8601 week and ``{prefix}_dow`` counts 1 =
    Sunday ... 7 = Saturday.  All parts are NULL when the timestamp is NULL.
    """
    c = _col(ts)
    day = F.to_date(c)
    return {
        f"{prefix}_date": day,
        f"{prefix}_year": F.year(c),
        f"{prefix}_month": F.month(c),
        f"{prefix}_week": F.weekofyear(day),
        f"{prefix}_dow": F.dayofweek(day),
        f"{prefix}_dom": F.dayofmonth(day),
        f"{prefix}_hour": F.hour(c),
        f"{prefix}_date_fmt": month_day_year(day),
    }
