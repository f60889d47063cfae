"""Incremental trip loads with Structured Streaming.

Exports land as Parquet files in a landing folder.  Each stream reads them with
the declared landing schema (no inference) and keeps its progress in a
checkpoint folder, so a stopped stream restarts where it left off.

Bronze, silver and gold append each micro-batch to their layer as a part of its own,
which readers see once it is whole.  A batch replayed after a failure takes the place of
its first attempt, so rows are never doubled, and single sources can be replaced, undone or
erased like those of any other load.  Cleaning is row-local, so results never depend on
batch boundaries.

Monthly counts are a stateful aggregation keyed by calendar month.  It uses no
watermark on purpose: rows may land years after their trip and must still be
counted in their own month, and the state holds one row per month, which stays
small.  Each micro-batch replaces the small result table whole, which is
idempotent when a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.times import parse_time_text
from ridelake.plans.layers import Lakehouse, create_source_views
from ridelake.plans.trips import LANDING_COLUMNS, LANDING_SCHEMA, SILVER_COLUMNS, owned_trips
from ridelake.sinks.parts import PartedTable
from ridelake.sinks.tables import replace_table


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed export files matching ``file_glob`` anywhere under ``folder``.

    Files may arrive directly in the folder or in per-arrival subfolders, however late;
    ``file_glob=None`` takes every file.  ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _append(
    stream: DataFrame, table: PartedTable, checkpoint: str, available_now: bool, made: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    """Append ``made(batch)`` of every micro-batch to a layer; the checkpoint names the stream."""
    table.ensure()

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(made(batch), checkpoint, batch_id)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_bronze(
    stream: DataFrame, lake: Lakehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving export rows, unchanged, to bronze."""
    table = lake.bronze_parts(stream.sparkSession)
    query = _append(stream, table, checkpoint, available_now, lambda rows: rows.select(*LANDING_COLUMNS))
    create_source_views(table, lake.bronze_source, LANDING_COLUMNS, lake.sources)
    return query


def stream_silver(
    stream: DataFrame, lake: Lakehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean arriving export rows and append them to silver."""
    table = lake.silver_parts(stream.sparkSession)
    query = _append(stream, table, checkpoint, available_now, owned_trips)
    create_source_views(table, lake.silver_source, SILVER_COLUMNS, lake.sources)
    return query


def stream_gold(
    stream: DataFrame, lake: Lakehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean arriving export rows and append them to gold."""
    return _append(stream, lake.gold_parts(stream.sparkSession), checkpoint, available_now, owned_trips)


def start_trip_streams(
    spark: SparkSession,
    landing: str,
    lake: Lakehouse,
    checkpoint_root: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the bronze, silver and gold streams over one landing folder.

    Each layer is its own query with its own checkpoint under
    ``checkpoint_root``, so each restarts independently and exactly once.
    """
    starts = (("bronze", stream_bronze), ("silver", stream_silver), ("gold", stream_gold))
    return [
        start(read_landing_stream(spark, landing, file_glob), lake, f"{checkpoint_root}/{layer}", available_now)
        for layer, start in starts
    ]


def monthly_trip_counts(rows: DataFrame) -> DataFrame:
    """Trips per (year, month) of the parsed request; unparsed requests group as NULL."""
    request = parse_time_text("request_time")
    return rows.groupBy(F.year(request).alias("year"), F.month(request).alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def stream_monthly_counts(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    table_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-month trip counts in ``table`` while exports keep landing."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table, table_format)

    writer = (
        monthly_trip_counts(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
