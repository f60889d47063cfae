"""Data-quality checks over raw and cleaned trips.

All checks are distributed: row-local classifications followed by grouped
counts with map-side partial aggregation.  Checks that need every column of a
row (repeats, deduplication) shuffle full rows once, hashed on the row itself.
Joins with rider profiles aggregate trips per rider first, so a rider with a
huge share of trips (a business account) arrives at the join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.labels import recode_product, recode_status
from ridelake.functions.text import spelling_key
from ridelake.functions.times import parse_time_text
from ridelake.operators.rows import first_failing, keep_latest
from ridelake.plans.trips import (
    EXPORT_COLUMNS,
    LANDING_COLUMNS,
    MISSING_CURRENCY,
    MISSING_NUMBER,
    MISSING_TIME,
)

# Trips landing later than this after their request count as late (90 days).
LATE_AFTER_SECONDS = 90 * 86_400

# The three raw time columns of an export.
TIME_COLUMNS = ("request_time", "begin_trip_time", "dropoff_time")

# Layouts of raw time text, tested in order; the first match names the shape.
# ``\z`` anchors at the very end (``$`` would also match before a final newline).
_D = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_T = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
PLACEHOLDER_TIME_TEXT = "1970-01-01 00:00:00 +0000 UTC"
TIME_SHAPES: list[tuple[str, str]] = [
    ("utc", f"^{_D} {_T} \\+0000 UTC\\z"),
    ("utc_fraction", f"^{_D} {_T}\\.[0-9]{{1,6}} \\+0000 UTC\\z"),
    ("offset", f"^{_D} {_T} [+-][0-9]{{4}} [^ ]+\\z"),
    ("iso_z", f"^{_D}T{_T}Z\\z"),
]


def _count() -> Column:
    return F.count(F.lit(1))


def _sum_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def unmapped_product_values(raw: DataFrame) -> DataFrame:
    """(source, raw product) pairs the source's dictionary leaves unmapped, with row counts."""
    label = recode_product("product_type", "source_id")
    return (
        raw.where(label.isNull())
        .groupBy("source_id", "product_type")
        .agg(_count().alias("rows"))
    )


def unmapped_status_values(raw: DataFrame) -> DataFrame:
    """Raw status codes without a label, with row counts."""
    return raw.where(recode_status("status").isNull()).groupBy("status").agg(_count().alias("rows"))


def currency_spellings(raw: DataFrame) -> DataFrame:
    """Per source: each raw fare-currency text, its rows and the value cleaning stores.

    Cleaning only fills a missing currency; case and padding variants pass
    through, so this lists what a currency rule would have to cover.
    """
    stored = F.coalesce(F.col("fare_currency"), F.lit(MISSING_CURRENCY))
    return raw.groupBy("source_id", "fare_currency").agg(_count().alias("rows")).select(
        "source_id", "fare_currency", stored.alias("stored_as"), "rows"
    )


def sentinel_counts_by_source(silver: DataFrame) -> DataFrame:
    """Per source: silver rows holding each missing-value sentinel or NULL."""
    return silver.groupBy("source_id").agg(
        _count().alias("rows"),
        _sum_if(F.col("DataSolicitacao") == F.lit(MISSING_TIME)).alias("request_missing"),
        _sum_if(F.col("TempoDeEsperaViagem") == F.lit(MISSING_NUMBER)).alias("wait_missing"),
        _sum_if(F.col("ValorPago") == F.lit(MISSING_NUMBER)).alias("fare_missing"),
        _sum_if(F.col("DistanciaPercorridaEmKM").isNull()).alias("distance_missing"),
        _sum_if(F.col("TipoProduto").isNull()).alias("product_missing"),
        _sum_if(F.col("StatusCorrida").isNull()).alias("status_missing"),
        _sum_if(F.col("AnoViagem").isNull()).alias("calendar_missing"),
    )


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Per source: rows, distinct rows over every column, and repeats.

    The first aggregation groups identical rows (NULLs equal) and combines
    repeats map-side; the second one only sums per-source counts.
    """
    copies = raw.groupBy(*[F.col(c) for c in LANDING_COLUMNS]).agg(_count().alias("copies"))
    per_source = copies.groupBy("source_id").agg(
        F.sum("copies").alias("rows"), _count().alias("distinct_rows")
    )
    return per_source.select(
        "source_id",
        F.col("rows").cast("long").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def dedup_trip_exports(raw: DataFrame) -> DataFrame:
    """One row per trip: the newest export, then the greatest fare (NULL last).

    A trip is its rider, source and export columns except the fare, compared
    exactly with NULLs equal; a re-export may correct the fare.
    """
    key = ["rider_id", "source_id", *[c for c in EXPORT_COLUMNS if c != "fare_amount"]]
    return keep_latest(raw.select(*LANDING_COLUMNS), key, ["exported_at", "fare_amount"])


def _failing_reason() -> Column:
    return first_failing(
        [
            (parse_time_text("request_time").isNull(), "bad_request_time"),
            (recode_product("product_type", "source_id").isNull(), "unknown_product"),
            (recode_status("status").isNull(), "unknown_status"),
        ]
    )


def quarantine_bad_trips(raw: DataFrame) -> DataFrame:
    """Raw rows failing a cleaning check, with the first failing reason.

    Checks in order: request time does not parse, product unknown to the row's
    source dictionary, status unknown.  Silver still keeps every row.
    """
    tagged = raw.select(*LANDING_COLUMNS, _failing_reason().alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def passing_trips(raw: DataFrame) -> DataFrame:
    """Raw rows passing every cleaning check; with the quarantine they make up the input."""
    return raw.select(*LANDING_COLUMNS).where(_failing_reason().isNull())


def _trips_per_rider(raw: DataFrame) -> DataFrame:
    request = parse_time_text("request_time")
    return raw.groupBy("rider_id").agg(
        _count().alias("trips"),
        F.min(request).alias("first_request"),
        F.max(request).alias("last_request"),
    )


def orphan_trip_riders(raw: DataFrame, riders: DataFrame) -> DataFrame:
    """Riders with trips but no profile row, with their trip row counts."""
    per_rider = raw.groupBy("rider_id").agg(_count().alias("rows"))
    return per_rider.join(riders.select("rider_id"), "rider_id", "left_anti")


def trips_by_rider_type(raw: DataFrame, riders: DataFrame) -> DataFrame:
    """Trips and distinct riders per rider type (NULL for riders without a profile).

    Trips are counted per rider before the join; since each rider id has one
    profile, the pre-aggregated rows per type are exactly its distinct riders.
    """
    per_rider = raw.groupBy("rider_id").agg(_count().alias("trips"))
    typed = per_rider.join(riders.select("rider_id", "rider_type"), "rider_id", "left")
    return typed.groupBy("rider_type").agg(
        F.sum("trips").cast("long").alias("trips"), F.count("rider_id").alias("riders")
    )


def rider_trip_counts(raw: DataFrame, riders: DataFrame) -> DataFrame:
    """Per rider profile: trip rows and first / last parsed request time."""
    per_rider = _trips_per_rider(raw)
    joined = riders.select("rider_id").join(per_rider, "rider_id", "left")
    return joined.select(
        "rider_id",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        "first_request",
        "last_request",
    )


def late_trip_rows(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows that landed more than ``late_after_seconds`` after the parsed request.

    The lag is an exact interval between clock times, so a landing a fraction of a
    second past the limit counts as late; ``lag_days`` is whole days, rounded down.
    """
    request = parse_time_text("request_time")
    lag = F.col("exported_at") - request
    out = raw.select(
        "rider_id",
        "source_id",
        "request_time",
        request.alias("request_ts"),
        "exported_at",
        lag.alias("_lag"),
    )
    return out.where(F.col("_lag") > F.make_dt_interval(secs=F.lit(late_after_seconds))).select(
        "rider_id",
        "source_id",
        "request_time",
        "request_ts",
        "exported_at",
        F.col("_lag").cast("interval day").cast("long").alias("lag_days"),
    )


def time_shape(c: Column) -> Column:
    """Layout name of a raw time text (see ``TIME_SHAPES``)."""
    shape = (
        F.when(c.isNull(), F.lit("null"))
        .when(c == F.lit(""), F.lit("empty"))
        .when(c == F.lit(PLACEHOLDER_TIME_TEXT), F.lit("placeholder"))
    )
    for name, pattern in TIME_SHAPES:
        shape = shape.when(c.rlike(pattern), F.lit(name))
    return shape.otherwise(F.lit("other"))


def time_text_shapes(raw: DataFrame) -> DataFrame:
    """Rows and parseable rows per (time column, layout)."""
    cells = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in TIME_COLUMNS])
        ).alias("cell")
    ).select("cell.column_name", "cell.text")
    text = F.col("text")
    return cells.groupBy("column_name", time_shape(text).alias("shape")).agg(
        _count().alias("rows"), F.count(parse_time_text(text)).alias("parsed_rows")
    )


def city_spellings(raw: DataFrame) -> DataFrame:
    """Distinct raw city texts with a folded key grouping their spelling variants.

    Rows are counted per exact text first; the Unicode folding then runs on
    the distinct spellings only.
    """
    per_city = raw.where(F.col("city").isNotNull()).groupBy("city").agg(_count().alias("rows"))
    return per_city.select("city", spelling_key(F.col("city")).alias("city_key"), "rows")


def approx_distinct_riders_by_city(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and estimated distinct riders per raw city text (HLL++ sketch)."""
    return raw.groupBy("city").agg(
        _count().alias("trips"), F.approx_count_distinct("rider_id", rsd).alias("riders_estimate")
    )
