"""Numeric narrowing, unit conversion and number-as-text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per statute mile, as the trip cleaning applies it.
KM_PER_MILE = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_float32(c: Column | str) -> Column:
    """Round to the nearest 32-bit float; bad input becomes NULL, not an error."""
    return _col(c).try_cast("float")


def miles_to_km(c: Column | str) -> Column:
    """Miles narrowed to 32-bit, widened back exactly, times 1.60934 in double."""
    return to_float32(c).cast("double") * F.lit(KM_PER_MILE)


def float32_text(c: Column | str) -> Column:
    """Shortest text that reads back as the 32-bit float (``12.0``, ``1.0E7``)."""
    return to_float32(c).cast("string")


def text_number(c: Column | str, missing: str | None = None) -> Column:
    """Read formatted number text (commas allowed) back as a double.

    Text equal to ``missing`` is the missing-value sentinel and gives NULL.
    """
    value = F.regexp_replace(_col(c), ",", "").try_cast("double")
    if missing is None:
        return value
    return F.when(_col(c) != F.lit(missing), value)
