"""Bronze, silver and gold loads of the trip history.

Storage layout.  Each layer is a :class:`~ridelake.sinks.parts.PartedTable`: every load
writes rows of its own, partitioned by ``source_id``, and the layer's name is a view over
the parts that count now.  A view per source, ``<layer>.trips_source_<n>``, reads only that
source's partitions.  One Spark job reads the landed exports once and writes all their
sources; writes are narrow, so a source holding a large share of rows is split across as
many tasks as its input has splits.

A load touches only the sources it brings, in every mode.  ``"error"`` (the default)
refuses sources already landed, ``"replace"`` puts the export in place of all that its
sources held, and ``"resume"`` does the same but goes on where an earlier attempt at the
load stopped.  All three layers are written before the first one shows anything, and each
then changes in one step.

Loads can be undone one by one (:func:`undo_load`), riders erased (:func:`erase_riders`),
and files that no layer shows deleted (:func:`clean_up`).  Silver and gold store each row's
rider for that, out of the readers' sight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.columns import require_columns
from ridelake.operators.rows import union_all
from ridelake.plans.trips import (
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    OWNER_COLUMNS,
    SILVER_COLUMNS,
    SOURCES,
    TYPED_COLUMNS,
    gold_record,
    owned_trips,
    typed_record,
)
from ridelake.session import new_token, run_dir
from ridelake.sinks.parts import ABANDONED_AFTER_SECONDS, Part, PartedTable, UnknownLoadError
from ridelake.sinks.tables import (
    TableExistsError,
    create_view,
    ensure_namespace,
    quote,
    read_table,
    replace_table,
    table_buckets,
    table_exists,
)

# Columns rows are clustered by inside each written file (request year, day of year).
DATE_CLUSTERING = ("AnoViagem", "DiaViagem")
WRITE_MODES = ("error", "replace", "resume")
FILE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class Lakehouse:
    """Namespaces and file format of one trip lakehouse."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    table_format: str = "parquet"
    sources: tuple[int, ...] = field(default=SOURCES)

    def __post_init__(self) -> None:
        if len({self.bronze, self.silver, self.gold}) != 3:
            raise ValueError("bronze, silver and gold need three distinct namespaces (each holds a 'trips' table)")
        if self.table_format not in FILE_FORMATS:
            raise ValueError(f"unknown table format {self.table_format!r}; layers are stored as one of {FILE_FORMATS}")

    @property
    def bronze_table(self) -> str:
        return f"{self.bronze}.trips"

    @property
    def silver_table(self) -> str:
        return f"{self.silver}.trips"

    @property
    def gold_table(self) -> str:
        return f"{self.gold}.trips"

    def bronze_source(self, source: int) -> str:
        return f"{self.bronze}.trips_source_{source}"

    def silver_source(self, source: int) -> str:
        return f"{self.silver}.trips_source_{source}"

    @property
    def typed_table(self) -> str:
        return f"{self.silver}.trips_typed"

    def typed_source(self, source: int) -> str:
        return f"{self.silver}.trips_typed_source_{source}"

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "trips", **kwargs) -> Lakehouse:
        """A lakehouse in fresh namespaces under the session's shared folder."""
        root = run_dir(spark, purpose)
        prefix = f"{purpose}_{new_token()}"
        lake = cls(bronze=f"{prefix}_bronze", silver=f"{prefix}_silver", gold=f"{prefix}_gold", **kwargs)
        for layer, ns in (("bronze", lake.bronze), ("silver", lake.silver), ("gold", lake.gold)):
            ensure_namespace(spark, ns, f"{root}/{layer}.db")
        return lake

    # The layers' stored parts

    def bronze_parts(self, spark: SparkSession) -> PartedTable:
        return PartedTable(spark, self.bronze_table, LANDING_SCHEMA, LANDING_COLUMNS, self.table_format)

    def silver_parts(self, spark: SparkSession) -> PartedTable:
        schema = owned_trips(_no_trips(spark)).schema
        return PartedTable(spark, self.silver_table, schema, ["source_id", *SILVER_COLUMNS], self.table_format)

    def gold_parts(self, spark: SparkSession) -> PartedTable:
        schema = owned_trips(_no_trips(spark)).schema
        return PartedTable(spark, self.gold_table, schema, SILVER_COLUMNS, self.table_format)

    def typed_parts(self, spark: SparkSession) -> PartedTable:
        schema = typed_record(_no_trips(spark), OWNER_COLUMNS).schema
        return PartedTable(spark, self.typed_table, schema, TYPED_COLUMNS, self.table_format)

    def layers(self, spark: SparkSession) -> list[PartedTable]:
        """Every layer that has been loaded, bronze first."""
        made = (self.bronze_parts(spark), self.silver_parts(spark), self.typed_parts(spark), self.gold_parts(spark))
        return [table for table in made if table.exists()]


def _no_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LANDING_SCHEMA)


def load_id_of(df: DataFrame) -> str:
    """Fingerprint of the files behind ``df``: their names, sizes and times of change.

    An export replaced under its old name thus makes another load.  Only the files are
    listed; no row is read.  A frame without files gets an id of its own.
    """
    names = [unquote(name) for name in df.inputFiles()]
    if not names:
        return new_token()
    files = df.sparkSession.read.format("binaryFile").load(names)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha256(str(tuple(files.agg(F.count("*"), F.sum(file)).first())).encode()).hexdigest()[:24]


def _check_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")


def _landed_sources(landed: DataFrame) -> set[int]:
    """The sources of a load; a row without one is an error, since no partition would hold it."""
    sources = {r[0] for r in landed.select("source_id").distinct().collect()}
    if None in sources:
        raise ValueError("landed trip export has rows without a source_id")
    return sources


def _refuse_landed(landed: DataFrame, tables: Sequence[PartedTable]) -> None:
    """An error if any of the export's sources has rows in ``tables``; an empty table costs nothing."""
    there = {source for table in tables for source in table.state().sources()}
    known = sorted(there & _landed_sources(landed)) if there else []
    if known:
        raise TableExistsError(f"source(s) already landed: {', '.join(map(str, known))}")


def sources_in(table: PartedTable, configured=()) -> list[int]:
    """Source ids with rows in a layer, plus the configured ones."""
    return sorted({*configured, *table.state().sources()})


def create_source_views(table: PartedTable, view_of: Callable[[int], str], columns: list[str], configured=()) -> list[int]:
    """A view per source (configured or present) of that source's rows.

    Existing views are kept: they name the layer, not its files, so they stay valid
    whatever is loaded.
    """
    sources = sources_in(table, configured)
    cols = ", ".join(f"`{c}`" for c in columns)
    for n in sources:
        query = f"SELECT {cols} FROM {quote(table.name)} WHERE source_id = {int(n)}"
        create_view(table.spark, view_of(n), query, if_missing=True)
    return sources


def _source_views(lake: Lakehouse, spark: SparkSession) -> None:
    create_source_views(lake.bronze_parts(spark), lake.bronze_source, LANDING_COLUMNS, lake.sources)
    create_source_views(lake.silver_parts(spark), lake.silver_source, SILVER_COLUMNS, lake.sources)


def _by_date(rows: DataFrame) -> DataFrame:
    """Rows sorted by request date within each task, by source first as the writer needs them.

    A local sort, no shuffle: files carry tight date statistics, and readers skip by them.
    """
    return rows.sortWithinPartitions("source_id", *DATE_CLUSTERING)


def _silver(bronze: DataFrame) -> DataFrame:
    return _by_date(owned_trips(bronze))


def load_bronze(landed: DataFrame, lake: Lakehouse, mode: str = "error", load_id: str | None = None) -> None:
    """Land raw export rows unchanged, beside or in place of what their sources held."""
    _check_mode(mode)
    spark = landed.sparkSession
    require_columns(landed, LANDING_COLUMNS, "landed trip export")
    table = lake.bronze_parts(spark)
    if mode == "error":
        _refuse_landed(landed, [table])
    load_id = load_id or load_id_of(landed)
    table.put(table.write(landed.select(*LANDING_COLUMNS), load_id), load_id)
    create_source_views(table, lake.bronze_source, LANDING_COLUMNS, lake.sources)


def load_silver(lake: Lakehouse, spark: SparkSession, mode: str = "error", load_id: str | None = None) -> None:
    """Clean every bronze row into the silver record, in place of all that silver held."""
    _check_mode(mode)
    bronze, table = lake.bronze_parts(spark), lake.silver_parts(spark)
    if mode == "error" and table.state().parts:
        raise TableExistsError(f"table {table.name} already exists")
    load_id = load_id or new_token()
    table.put(table.write(_silver(bronze.rows()), load_id), load_id, whole=True)
    create_source_views(table, lake.silver_source, SILVER_COLUMNS, lake.sources)


def load_silver_typed(lake: Lakehouse, spark: SparkSession, mode: str = "error") -> None:
    """Optional typed silver: cleaned values with real types and no sentinels, per source.

    For callers who want numbers and timestamps rather than the stored text; same layout
    as silver.
    """
    _check_mode(mode)
    table, load_id = lake.typed_parts(spark), new_token()
    if mode == "error" and table.state().parts:
        raise TableExistsError(f"table {table.name} already exists")
    rows = typed_record(lake.bronze_parts(spark).rows(), OWNER_COLUMNS)
    table.put(table.write(rows, load_id), load_id, whole=True)
    create_source_views(table, lake.typed_source, TYPED_COLUMNS[1:], lake.sources)


def _read_back(table: PartedTable, view_of: Callable[[int], str], columns: list[str], lake: Lakehouse) -> DataFrame:
    """Rows of all source views, each led by its ``source_id``."""
    sources = create_source_views(table, view_of, columns, lake.sources)
    read = [read_table(table.spark, view_of(n)).select(F.lit(n).cast("int").alias("source_id"), "*") for n in sources]
    return union_all(read)


def typed_rows(lake: Lakehouse, spark: SparkSession) -> DataFrame:
    """All typed silver source tables read back, each row led by its ``source_id``."""
    return _read_back(lake.typed_parts(spark), lake.typed_source, TYPED_COLUMNS[1:], lake)


def gold_frame(lake: Lakehouse, spark: SparkSession) -> DataFrame:
    """The silver rows of every source, whatever its number."""
    return gold_record(read_table(spark, lake.silver_table))


def load_gold(lake: Lakehouse, spark: SparkSession, load_id: str | None = None) -> None:
    """Store the union of all silver sources in place of all that gold held."""
    table, load_id = lake.gold_parts(spark), load_id or new_token()
    table.put(table.write(_by_date(lake.silver_parts(spark).rows()), load_id), load_id, whole=True)


def run_trip_load(
    landed: DataFrame,
    lake: Lakehouse,
    mode: str = "error",
    load_id: str | None = None,
) -> DataFrame:
    """Bring the sources that ``landed`` holds through bronze, silver and gold; returns gold.

    No mode touches other sources.  In ``"resume"`` mode a layer that an earlier attempt at
    this ``load_id`` wrote to its end is used as it is; where a later load has meanwhile
    replaced a source, that one stays.
    """
    _check_mode(mode)
    spark = landed.sparkSession
    require_columns(landed, LANDING_COLUMNS, "landed trip export")
    load_id = load_id or load_id_of(landed)
    bronze, silver, gold = lake.bronze_parts(spark), lake.silver_parts(spark), lake.gold_parts(spark)
    if mode == "error":
        _refuse_landed(landed, [bronze, silver])
    sources = _landed_sources(landed) if mode == "resume" else set()

    rows, unshown = landed.select(*LANDING_COLUMNS), []
    for table, made in ((bronze, lambda rows: rows), (silver, _silver), (gold, _by_date)):
        parts: list[Part] | None = None
        if mode == "resume" and sources <= table.has_load(load_id):
            parts = [p for p in table.brought(load_id) if p.source in sources]
            sources = {p.source for p in parts}
        else:
            if mode == "resume":
                parts = table.finished(load_id, sources)
            if parts is None:
                parts = table.write(made(rows), load_id)
            unshown.append((table, parts))
        rows = table.rows(parts)
    for table, parts in unshown:
        table.put(parts, load_id)
    _source_views(lake, spark)
    return read_table(spark, lake.gold_table)


def undo_load(lake: Lakehouse, spark: SparkSession, load_id: str) -> None:
    """Take back one load: its sources hold again, in every layer, what they held before it.

    Sources that were loaded again since keep that later load.  Undoing twice changes
    nothing more; a load that was never made, or whose predecessors were cleaned up, is an
    :class:`~ridelake.sinks.parts.UnknownLoadError` and changes nothing.
    """
    found = [table for table in lake.layers(spark) if table.can_undo(load_id)]
    if not found:
        raise UnknownLoadError(f"no load {load_id} that can be undone")
    for table in found:
        table.undo(load_id)


def erase_riders(lake: Lakehouse, spark: SparkSession, riders: DataFrame, profiles: str | None = None) -> None:
    """Remove all rows of the riders in ``riders.rider_id`` from every layer and its earlier versions.

    ``profiles`` names a table of rider profiles that lose theirs as well.  Rows of other
    riders stay, even where they equal an erased one in all that readers see.  Riders without
    rows are no error.  No load may run meanwhile; one that was stopped must start again.
    """
    for table in lake.layers(spark):
        table.erase("rider_id", riders)
    if profiles and table_exists(spark, profiles):
        kept = read_table(spark, profiles).join(riders.select("rider_id").distinct(), "rider_id", "left_anti")
        replace_table(kept, profiles, bucket_by=table_buckets(spark, profiles), keep_previous=False)


def rider_records(lake: Lakehouse, spark: SparkSession, riders: DataFrame, profiles: str | None = None) -> DataFrame:
    """All that the lakehouse holds about the riders in ``riders.rider_id``, for them to read.

    One row per stored row: its ``rider_id``, ``layer``, ``source_id``, ``exported_at`` (known
    in bronze), whether it is ``current``, and the ``record`` as JSON, nulls included.  Rows that
    a later load replaced count until :func:`clean_up` deletes them.  ``profiles`` names a table
    of rider profiles to search as well.  Riders without rows have none here.
    """
    asked = riders.select("rider_id").distinct()
    names = {lake.bronze_table: "bronze", lake.silver_table: "silver", lake.typed_table: "silver_typed", lake.gold_table: "gold"}

    def records(rows: DataFrame, layer: str, columns: Sequence[str]) -> DataFrame:
        unknown = {"source_id": F.lit(None).cast("int"), "exported_at": F.lit(None).cast("timestamp_ntz"), "current": F.lit(True)}
        return rows.join(asked, "rider_id", "left_semi").select(
            "rider_id",
            F.lit(layer).alias("layer"),
            *((F.col(c) if c in rows.columns else value).alias(c) for c, value in unknown.items()),
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("record"),
        )

    found = [records(table.held(), names[table.name], table.shown) for table in lake.layers(spark)]
    if profiles:
        rows = read_table(spark, profiles)
        found.append(records(rows, "profiles", rows.columns))
    return union_all(found)


def clean_up(lake: Lakehouse, spark: SparkSession, abandoned_after: float = ABANDONED_AFTER_SECONDS) -> None:
    """Delete all files that no layer shows; earlier loads can then no longer be undone.

    Files of loads that may still run, begun less than ``abandoned_after`` seconds ago, stay.
    """
    for table in lake.layers(spark):
        table.clean_up(abandoned_after)


def stored_rows(lake: Lakehouse, spark: SparkSession) -> DataFrame:
    """Rows that bronze, silver and gold show, and rows in all their files, by layer and source.

    Gold is one row, without a source.
    """
    counts = []
    for layer, table in (("bronze", lake.bronze_parts(spark)), ("silver", lake.silver_parts(spark)), ("gold", lake.gold_parts(spark))):
        shown = table.rows().groupBy("source_id").agg(F.count("*").alias("table_rows"))
        both = shown.join(table.stored_rows(), "source_id", "full_outer")
        if layer == "gold":
            both = both.agg(F.sum("table_rows").alias("table_rows"), F.sum("stored_rows").alias("stored_rows"))
            both = both.withColumn("source_id", F.lit(None).cast("int"))
        counts.append(
            both.select(
                F.lit(layer).alias("layer"),
                "source_id",
                *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("table_rows", "stored_rows")),
            )
        )
    return union_all(counts)


def bronze_rows(lake: Lakehouse, spark: SparkSession) -> DataFrame:
    """All bronze source tables read back and concatenated."""
    sources = create_source_views(lake.bronze_parts(spark), lake.bronze_source, LANDING_COLUMNS, lake.sources)
    return union_all([read_table(spark, lake.bronze_source(n)) for n in sources])


def silver_rows(lake: Lakehouse, spark: SparkSession) -> DataFrame:
    """All silver source tables read back, each row led by its ``source_id``."""
    return _read_back(lake.silver_parts(spark), lake.silver_source, SILVER_COLUMNS, lake)


def layer_row_counts(lake: Lakehouse, spark: SparkSession) -> DataFrame:
    """Rows per source in bronze and in silver, to reconcile a load."""
    bronze = read_table(spark, lake.bronze_table).groupBy("source_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    silver = read_table(spark, lake.silver_table).groupBy("source_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    joined = bronze.join(silver, "source_id", "full_outer")
    return joined.select(
        F.col("source_id").cast("int").alias("source_id"),
        F.coalesce("bronze_rows", F.lit(0)).cast("long").alias("bronze_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
    )


def check_load(lake: Lakehouse, spark: SparkSession) -> list[str]:
    """Problems found when reconciling a finished load; empty when it is consistent.

    Bronze and silver must hold the same rows per source (cleaning keeps every
    row) and gold as many rows as silver.  Counts come from two small
    aggregations and one count; nothing is collected but per-source totals.
    """
    problems = [
        f"source {r['source_id']}: bronze has {r['bronze_rows']} rows, silver {r['silver_rows']}"
        for r in layer_row_counts(lake, spark).where("bronze_rows <> silver_rows").collect()
    ]
    silver_total = read_table(spark, lake.silver_table).count()
    gold_total = read_table(spark, lake.gold_table).count()
    if gold_total != silver_total:
        problems.append(f"gold has {gold_total} rows, silver {silver_total}")
    return problems
