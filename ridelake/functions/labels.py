"""Exact-match recoding of raw categories to labels.

Each recoding behaves like a ``CASE`` without ``ELSE``: an exact, case-sensitive
match gives the label, anything else (including NULL) gives NULL.  Dictionaries
are plain data; lookups compile to a literal map probe inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product spellings every source maps, and their canonical product labels.
PRODUCT_LABELS: dict[str, str] = {
    "uberX": "Uber X",
    "UberX": "Uber X",
    "uberx": "Uber X",
    "Comfort Planet": "Uber Comfort",
    "Comfort": "Uber Comfort",
    "SELECT": "Uber Select",
    "Select": "Uber Select",
    "UberSELECT": "Uber Select",
    "Moto": "Uber Moto",
    "Flash Moto": "Flash Moto",
    "VIP": "Uber Vip",
    "Flash": "Uber Flash",
    "Black": "Uber Black",
    "UberBlack": "Uber Black",
    "UberBLACK": "Uber Black",
    "Prioridade": "Uber Prioridade",
    "Uber Promo": "Uber Promo",
    "UberVIP": "Uber Vip",
    "null": "Não informado",
}

# Extra product spellings known to only one landing source.
SOURCE_PRODUCT_LABELS: dict[int, dict[str, str]] = {
    4: {
        "Uber Acordo": "Uber Acordo",
        "UberAcordo": "Uber Acordo",
        "UBER Acordo": "Uber Acordo",
    },
    5: {
        "UberFlash": "Uber Flash",
        "BlackBAG": "Uber Black BAG",
    },
}

# Trip status codes and their Portuguese labels.
STATUS_LABELS: dict[str, str] = {
    "completed": "Concluida",
    "unfulfilled": "Descartada",
    "rider_canceled": "Cancelada",
    "driver_canceled": "Motorista Cancelou",
    "fare_split": "Corrida Dividida",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact-match dictionary lookup; unmatched values and NULL give NULL."""
    pairs = []
    for key, label in mapping.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def recode_product(
    product: Column | str,
    source_id: Column | str,
    shared: Mapping[str, str] = PRODUCT_LABELS,
    per_source: Mapping[int, Mapping[str, str]] = SOURCE_PRODUCT_LABELS,
) -> Column:
    """Canonical product label under the row's own source dictionary.

    The shared dictionary applies to every source; a source's additions apply
    only to rows of that source, so one spelling can map in one source and be
    NULL in another.
    """
    label = lookup(product, shared)
    extras = [
        F.when(_col(source_id) == F.lit(src), lookup(product, extra))
        for src, extra in per_source.items()
    ]
    return F.coalesce(label, *extras) if extras else label


def recode_status(status: Column | str, mapping: Mapping[str, str] = STATUS_LABELS) -> Column:
    """Portuguese status label; unknown codes give NULL."""
    return lookup(status, mapping)
