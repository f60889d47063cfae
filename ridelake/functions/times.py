"""Time text parsing and calendar fields.

Trip exports carry times as text in several layouts.  The cleaning rule keeps the
first 19 characters and reads them as ``yyyy-MM-dd HH:mm:ss`` (a ``T`` may stand
for the space).  Fractions, offsets and zone names after that are dropped without
moving the clock, and everything else becomes NULL.  Results are
``TIMESTAMP_NTZ``, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact layout a 19-character time prefix must have to be parsed.
TIME_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Portuguese weekday names, Sunday first (Spark's dayofweek numbers Sunday as 1).
WEEKDAYS_PT = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sabado")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_prefix(c: Column | str) -> Column:
    """The first 19 characters of a time text (NULL stays NULL)."""
    return F.substring(_col(c), 1, 19)


def parse_time_text(c: Column | str) -> Column:
    """Parse a raw time text to ``TIMESTAMP_NTZ`` with whole seconds.

    The prefix must match the layout exactly; impossible dates (Feb 30, hour 24)
    and any other text give NULL instead of an error, under ANSI mode or not.
    """
    head = time_prefix(c)
    return F.when(
        head.rlike(TIME_PREFIX_PATTERN),
        F.translate(head, "T", " ").try_cast("timestamp_ntz"),
    )


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``; NULL if either is NULL.

    Subtracting clock times gives an interval without a detour through the session's
    zone, whose daylight-saving gaps would move times inside them.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("long")


def minutes_text(seconds: Column | str) -> Column:
    """Seconds as minutes with two decimals, half-even, with thousands commas."""
    return F.format_number(_col(seconds) / F.lit(60), 2)


def weekday_pt(ts: Column | str) -> Column:
    """Portuguese weekday name of a timestamp's calendar date (NULL stays NULL)."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_PT])
    return F.try_element_at(names, F.dayofweek(_col(ts)))


def timestamp_text(ts: Column | str) -> Column:
    """Render a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return _col(ts).cast("string")


def ntz_literal(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")
