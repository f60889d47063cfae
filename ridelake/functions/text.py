"""Text folding for grouping spelling variants.

Spark SQL has no Unicode normalization function, so accent stripping runs as an
Arrow-batched pandas UDF.  Callers apply it after aggregating to distinct values,
which keeps the Python work proportional to the number of spellings, not rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _accent_stripper():
    # Built in a closure so the UDF ships to executors by value and needs
    # nothing but the standard library there.
    def strip(values: pd.Series) -> pd.Series:
        import unicodedata

        def fold(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return values.map(fold)

    return F.pandas_udf(strip, StringType())


strip_accents = _accent_stripper()
strip_accents.__doc__ = "Decompose to NFD and drop combining marks (``São`` -> ``Sao``)."


def spelling_key(c: Column | str) -> Column:
    """Accent-free, lower-case text with outer spaces trimmed and inner runs single."""
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(strip_accents(col))
    return F.regexp_replace(F.trim(folded), " +", " ")
