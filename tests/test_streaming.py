"""Streaming loads: batches of any size, restarts without lost or doubled rows, late rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from support import data_dir, duck, rows_of

from ridelake import jobs
from ridelake.plans import layers
from ridelake.plans.reference_sql import STREAM_MONTHLY_TRIP_COUNTS_SQL
from ridelake.plans.trips import LANDING_COLUMNS, clean_trips, gold_record
from ridelake.session import run_dir
from ridelake.sinks.tables import read_table
from ridelake.streaming import trips as streams

CHUNKS = 4


@pytest.fixture(scope="module")
def landed(spark):
    return jobs.trips_table(spark, data_dir("odd")).select(*LANDING_COLUMNS)


def _land_chunk(df, folder, i):
    """Write one arriving export chunk (rows in exported_at order) into the landing folder."""
    # Order by every column so chunks never overlap (identical rows are interchangeable).
    ordered = df.withColumn("_rn", F.row_number().over(Window.orderBy("exported_at", *LANDING_COLUMNS)))
    total = df.count()
    lo, hi = total * i // CHUNKS, total * (i + 1) // CHUNKS
    chunk = ordered.where((F.col("_rn") > lo) & (F.col("_rn") <= hi)).drop("_rn")
    chunk.coalesce(1).write.parquet(f"{folder}/chunk_{i:03d}")
    return chunk


def _arrive_and_run(spark, landed, start_stream, folder, checkpoint):
    """Land chunks one at a time; restart the stream from its checkpoint after each."""
    for i in range(CHUNKS):
        _land_chunk(landed, folder, i)
        stream = streams.read_landing_stream(spark, folder, file_glob="*.parquet", max_files_per_trigger=1)
        start_stream(stream, checkpoint).awaitTermination()


def test_stream_bronze_restarts_without_lost_or_doubled_rows(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "s")
    folder, checkpoint = run_dir(spark, "landing"), run_dir(spark, "ck")
    _arrive_and_run(spark, landed, lambda s, ck: streams.stream_bronze(s, lake, ck), folder, checkpoint)
    assert rows_of(layers.bronze_rows(lake, spark)) == rows_of(landed)
    for n in lake.sources:
        assert read_table(spark, lake.bronze_source(n)).where(F.col("source_id") != n).count() == 0


def test_stream_silver_and_gold_equal_batch_results(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "s")
    folder = run_dir(spark, "landing")
    ck_silver, ck_gold = run_dir(spark, "ck"), run_dir(spark, "ck")
    for i in range(CHUNKS):
        _land_chunk(landed, folder, i)
        for start, ck in ((streams.stream_silver, ck_silver), (streams.stream_gold, ck_gold)):
            stream = streams.read_landing_stream(spark, folder, max_files_per_trigger=1)
            start(stream, lake, ck).awaitTermination()
    assert rows_of(layers.silver_rows(lake, spark)) == rows_of(clean_trips(landed))
    assert rows_of(read_table(spark, lake.gold_table)) == rows_of(gold_record(clean_trips(landed)))


def test_monthly_counts_take_late_rows_into_past_months(spark, landed):
    folder, checkpoint = run_dir(spark, "landing"), run_dir(spark, "ck")
    table = f"{layers.Lakehouse.scratch(spark, 's').gold}.monthly_trip_counts"
    _arrive_and_run(
        spark, landed, lambda s, ck: streams.stream_monthly_counts(s, table, ck), folder, checkpoint
    )
    expected = duck(STREAM_MONTHLY_TRIP_COUNTS_SQL, data_dir("odd"))
    assert rows_of(read_table(spark, table)) == rows_of(expected)


def test_all_layer_streams_together(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "s")
    folder, checkpoints = run_dir(spark, "landing"), run_dir(spark, "ck")
    for i in range(2):
        _land_chunk(landed, folder, i)
        for query in streams.start_trip_streams(spark, folder, lake, checkpoints):
            query.awaitTermination()
    bronze = layers.bronze_rows(lake, spark)
    assert bronze.count() == landed.count() * 2 // CHUNKS
    assert rows_of(read_table(spark, lake.gold_table)) == rows_of(gold_record(clean_trips(bronze)))
    assert rows_of(layers.silver_rows(lake, spark)) == rows_of(clean_trips(bronze))


def test_batch_failing_mid_write_then_restart_is_exactly_once(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "s")
    folder, checkpoint = run_dir(spark, "landing"), run_dir(spark, "ck")
    landed.repartition(4).write.parquet(f"{folder}/batch_000")

    # Tasks reading source 4 fail, as if their executor were lost mid-batch;
    # tasks of the other sources may already have written files.
    stream = streams.read_landing_stream(spark, folder)
    crashing = stream.where(
        F.coalesce(F.when(F.col("source_id") == 4, F.raise_error(F.lit("executor lost"))).cast("boolean"), F.lit(True))
    )
    with pytest.raises(Exception):
        streams.stream_bronze(crashing, lake, checkpoint).awaitTermination()

    streams.stream_bronze(streams.read_landing_stream(spark, folder), lake, checkpoint).awaitTermination()
    assert rows_of(layers.bronze_rows(lake, spark)) == rows_of(landed)
