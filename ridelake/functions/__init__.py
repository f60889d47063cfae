"""``Column -> Column`` helpers used by the cleaning spec and reports."""

from ridelake.functions.labels import (
    PRODUCT_LABELS,
    SOURCE_PRODUCT_LABELS,
    STATUS_LABELS,
    lookup,
    recode_product,
    recode_status,
)
from ridelake.functions.numbers import (
    KM_PER_MILE,
    float32_text,
    miles_to_km,
    text_number,
    to_float32,
)
from ridelake.functions.text import spelling_key, strip_accents
from ridelake.functions.times import (
    TIME_PREFIX_PATTERN,
    WEEKDAYS_PT,
    elapsed_seconds,
    minutes_text,
    ntz_literal,
    parse_time_text,
    time_prefix,
    timestamp_text,
    weekday_pt,
)

__all__ = [
    "KM_PER_MILE",
    "PRODUCT_LABELS",
    "SOURCE_PRODUCT_LABELS",
    "STATUS_LABELS",
    "TIME_PREFIX_PATTERN",
    "WEEKDAYS_PT",
    "elapsed_seconds",
    "float32_text",
    "lookup",
    "miles_to_km",
    "minutes_text",
    "ntz_literal",
    "parse_time_text",
    "recode_product",
    "recode_status",
    "spelling_key",
    "strip_accents",
    "text_number",
    "time_prefix",
    "timestamp_text",
    "to_float32",
    "weekday_pt",
]
