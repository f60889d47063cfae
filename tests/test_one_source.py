"""Loading, reloading and resuming single sources; exports as riders and schedulers leave them."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from support import data_dir, rows_of

from ridelake import jobs
from ridelake.functions.times import elapsed_seconds
from ridelake.plans import layers
from ridelake.plans.trips import EXPORT_COLUMNS, LANDING_COLUMNS, clean_trips, gold_record, landed_csv_trips
from ridelake.session import run_dir
from ridelake.sinks.parts import UnknownLoadError
from ridelake.sinks.tables import TableExistsError, create_table, read_table
from ridelake.streaming import trips as streams


@pytest.fixture
def landed(spark):
    return jobs.trips_table(spark, data_dir("odd"))


def _sources(spark, lake):
    return {
        n: (rows_of(read_table(spark, lake.bronze_source(n))), rows_of(read_table(spark, lake.silver_source(n))))
        for n in lake.sources
    }


def test_reloading_a_source_leaves_the_others(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    layers.run_trip_load(landed, lake)
    before = _sources(spark, lake)
    corrected = landed.where("source_id = 4").limit(3)
    for _ in range(2):
        gold = layers.run_trip_load(corrected, lake, mode="replace")
        after = _sources(spark, lake)
        assert {n: after[n] for n in (1, 2, 3, 5)} == {n: before[n] for n in (1, 2, 3, 5)}
        assert sum(after[4][0].values()) == sum(after[4][1].values()) == 3
        assert gold.count() == landed.where("source_id != 4").count() + 3


def test_a_new_source_lands_beside_the_others_and_a_known_one_is_refused(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    layers.run_trip_load(landed.where("source_id = 1"), lake)
    gold = layers.run_trip_load(landed.where("source_id = 2"), lake)
    assert gold.count() == landed.where("source_id IN (1, 2)").count()
    before = _sources(spark, lake)
    with pytest.raises(TableExistsError, match="2"):
        layers.run_trip_load(landed.where("source_id IN (2, 3)"), lake)
    assert _sources(spark, lake) == before


def _others(spark, lake, source):
    """What every layer holds of the other sources."""
    bronze = read_table(spark, lake.bronze_table).where(F.col("source_id") != source)
    silver = read_table(spark, lake.silver_table).where(F.col("source_id") != source)
    gold = lake.gold_parts(spark).rows().where(F.col("source_id") != source)
    return rows_of(bronze), rows_of(silver), rows_of(gold)


def _streamed(spark, landed, lake):
    folder, checkpoints = run_dir(spark, "landing"), run_dir(spark, "ck")
    landed.write.parquet(f"{folder}/first")
    for query in streams.start_trip_streams(spark, folder, lake, checkpoints):
        query.awaitTermination()
    return folder, checkpoints


@pytest.mark.parametrize("before", ["complete load", "half shown load", "streams"])
@pytest.mark.parametrize("mode", ["replace", "resume"])
def test_no_mode_touches_other_sources(spark, landed, before, mode):
    lake = layers.Lakehouse.scratch(spark, "one")
    if before == "streams":
        _streamed(spark, landed, lake)
    else:
        layers.run_trip_load(landed, lake)
    if before == "half shown load":
        bronze = lake.bronze_parts(spark)
        bronze.put(bronze.write(landed.where("source_id = 4"), "stopped"), "stopped")
    expected = _others(spark, lake, 4)
    gold = layers.run_trip_load(landed.where("source_id = 4").limit(6), lake, mode=mode, load_id="corrected")
    assert _others(spark, lake, 4) == expected
    assert gold.count() == landed.where("source_id != 4").count() + 6
    assert layers.check_load(lake, spark) == []


def test_one_export_file_resumes_source_by_source(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    for n in (1, 2, 2):
        gold = layers.run_trip_load(landed.where(F.col("source_id") == n), lake, mode="resume")
    assert gold.count() == landed.where("source_id <= 2").count()


def test_resuming_an_old_load_keeps_the_later_one(spark, landed):
    lake, fourth = layers.Lakehouse.scratch(spark, "one"), landed.where("source_id = 4")
    bronze = lake.bronze_parts(spark)
    bronze.put(bronze.write(fourth, "old"), "old")  # stopped before silver showed anything
    layers.run_trip_load(fourth.limit(5), lake, mode="replace", load_id="later")
    assert layers.run_trip_load(fourth, lake, mode="resume", load_id="old").count() == 5
    assert layers.check_load(lake, spark) == []


def test_readers_find_whole_loads_at_every_step(spark, landed, monkeypatch):
    lake = layers.Lakehouse.scratch(spark, "one")
    layers.run_trip_load(landed, lake)
    counts, spark_sql = set(), type(spark).sql

    def watched(session, query, *args, **kwargs):
        counts.add(spark_sql(spark, f"SELECT count(*) FROM {lake.gold_table}").first()[0])
        return spark_sql(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", watched)
    layers.run_trip_load(landed.where("source_id IN (1, 4)").limit(9), lake, mode="replace")
    monkeypatch.undo()
    assert counts == {landed.count(), read_table(spark, lake.gold_table).count()}


def test_streams_go_on_after_a_correction(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    folder, checkpoints = _streamed(spark, landed, lake)
    layers.run_trip_load(landed.where("source_id = 1").limit(3), lake, mode="replace", load_id="fix")
    for part, expected in (("second", 3 + 2), ("third", 3 + 4)):
        landed.where("source_id = 1").limit(2).write.parquet(f"{folder}/{part}")
        for query in streams.start_trip_streams(spark, folder, lake, checkpoints):
            query.awaitTermination()
        assert lake.gold_parts(spark).rows().where("source_id = 1").count() == expected
    layers.undo_load(lake, spark, "fix")
    assert lake.gold_parts(spark).rows().where("source_id = 1").count() == landed.where("source_id = 1").count() + 4


def test_a_replayed_batch_is_not_added_twice(spark, landed):
    bronze = layers.Lakehouse.scratch(spark, "one").bronze_parts(spark)
    for batch in (0, 0, 1, 1, 0):
        bronze.append(landed.select(*LANDING_COLUMNS), "stream", batch)
    assert bronze.rows().count() == 2 * landed.count()


def test_undo_restores_one_load_and_keeps_later_ones(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    layers.run_trip_load(landed, lake, load_id="all")
    before = _sources(spark, lake)
    layers.run_trip_load(landed.where("source_id = 1").withColumn("fare_amount", F.lit(None).cast("double")), lake, "replace", "bad")
    layers.run_trip_load(landed.where("source_id = 2").limit(4), lake, "replace", "good")
    for _ in range(2):
        layers.undo_load(lake, spark, "bad")
        after = _sources(spark, lake)
        assert {n: after[n] for n in (1, 3, 4, 5)} == {n: before[n] for n in (1, 3, 4, 5)}
        assert sum(after[2][0].values()) == sum(after[2][1].values()) == 4
    with pytest.raises(UnknownLoadError, match="never made"):
        layers.undo_load(lake, spark, "never made")
    assert _sources(spark, lake) == after


def test_undo_passes_over_loads_undone_before(spark, landed):
    lake, first = layers.Lakehouse.scratch(spark, "one"), landed.where("source_id = 1")
    layers.run_trip_load(first, lake, load_id="all")
    layers.run_trip_load(first.limit(3), lake, "replace", "bad")
    layers.run_trip_load(first.limit(5), lake, "replace", "worse")
    layers.undo_load(lake, spark, "bad")
    assert read_table(spark, lake.gold_table).count() == 5
    layers.undo_load(lake, spark, "worse")
    assert read_table(spark, lake.gold_table).count() == first.count()


def test_erased_riders_are_gone_from_every_file(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    _streamed(spark, landed.where("source_id = 2"), lake)
    layers.run_trip_load(landed.where("source_id != 2"), lake)
    layers.load_silver_typed(lake, spark)
    asked = landed.select("rider_id").distinct().orderBy("rider_id").limit(9).union(spark.range(-1, 0)).persist()
    # A made-up rider whose trips equal those of an erased one in all that readers see.
    twin = landed.join(asked, "rider_id", "left_semi").withColumn("rider_id", F.lit(-7).cast("long")).withColumn("source_id", F.lit(6))
    layers.run_trip_load(twin.select(*LANDING_COLUMNS), lake, load_id="twin")
    layers.run_trip_load(landed.where("source_id = 1").limit(3), lake, "replace", "fix")
    kept = landed.unionByName(twin).join(asked, "rider_id", "left_anti")
    create_table(landed.select("rider_id").distinct(), f"{lake.bronze}.riders")
    for _ in range(2):
        layers.erase_riders(lake, spark, asked, profiles=f"{lake.bronze}.riders")
        for table in lake.layers(spark):
            for name in table.tables():
                assert read_table(spark, f"{table.namespace}.{name}").join(asked, "rider_id", "left_semi").count() == 0
        assert read_table(spark, f"{lake.bronze}.riders").join(asked, "rider_id", "left_semi").count() == 0
        assert layers.check_load(lake, spark) == []
    layers.undo_load(lake, spark, "fix")
    assert rows_of(read_table(spark, lake.bronze_table)) == rows_of(kept.select(*LANDING_COLUMNS))
    assert rows_of(read_table(spark, lake.gold_table)) == rows_of(gold_record(clean_trips(kept)))


def test_rider_records_hold_every_stored_row(spark, landed):
    lake, profiles = layers.Lakehouse.scratch(spark, "one"), jobs.riders_table(spark, data_dir("odd"))
    layers.run_trip_load(landed, lake)
    fixed = landed.where("source_id = 4").limit(3)
    layers.run_trip_load(fixed, lake, "replace")
    create_table(profiles, f"{lake.bronze}.riders")
    asked = landed.select("rider_id").distinct().where("rider_id % 2 = 0").union(spark.range(-1, 0)).persist()
    found = layers.rider_records(lake, spark, asked, f"{lake.bronze}.riders").persist()
    held = {True: landed.where("source_id != 4").unionByName(fixed), False: landed.where("source_id = 4")}
    for current, rows in held.items():
        mine = rows.join(asked, "rider_id", "left_semi")
        owners = rows_of(mine.select("rider_id", "source_id"))
        for layer in ("bronze", "silver", "gold"):
            there = found.where((F.col("layer") == layer) & (F.col("current") == current))
            assert rows_of(there.select("rider_id", "source_id")) == owners
        bronze = found.where((F.col("layer") == "bronze") & (F.col("current") == current))
        texts = mine.select("rider_id", "exported_at", "city", "request_time", "begintrip_address")
        read = [json.loads(r["record"]) for r in bronze.collect()]
        assert sorted(str([r[c] for c in texts.columns[2:]]) for r in read) == sorted(str(list(r)[2:]) for r in texts.collect())
        assert rows_of(bronze.select("rider_id", "exported_at")) == rows_of(mine.select("rider_id", "exported_at"))
    assert found.where("layer = 'profiles'").count() == profiles.join(asked, "rider_id", "left_semi").count() > 0
    layers.clean_up(lake, spark, abandoned_after=0)
    assert layers.rider_records(lake, spark, asked).where("NOT current").count() == 0


def test_clean_up_leaves_shown_rows_and_running_loads(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    layers.run_trip_load(landed, lake)
    layers.run_trip_load(landed.where("source_id = 4").limit(8), lake, "replace", "fix")
    running = lake.bronze_parts(spark).write(landed.limit(2), "running")
    before = _sources(spark, lake)
    for _ in range(2):
        layers.clean_up(lake, spark)
        assert _sources(spark, lake) == before
        left = layers.stored_rows(lake, spark).agg(F.sum(F.col("stored_rows") - F.col("table_rows"))).first()[0]
        assert left == lake.bronze_parts(spark).rows(running).count() == 2
    with pytest.raises(UnknownLoadError):
        layers.undo_load(lake, spark, "fix")
    layers.clean_up(lake, spark, abandoned_after=0)
    assert layers.stored_rows(lake, spark).where("stored_rows <> table_rows").count() == 0


def test_resume_passes_a_folder_that_the_catalog_does_not_know(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "one")
    for table in (lake.bronze_table, lake.silver_table):
        namespace, name = table.split(".")
        folder = spark.catalog.getDatabase(namespace).locationUri.removeprefix("file:")
        os.makedirs(f"{folder}/{name}/_temporary")
    assert layers.run_trip_load(landed, lake, mode="resume").count() == landed.count()


def test_an_export_replaced_under_its_name_is_another_load(spark, landed, tmp_path):
    path = str(tmp_path / "trip_history.parquet")
    landed.limit(5).write.parquet(path)
    lake = layers.Lakehouse.scratch(spark, "one")
    assert layers.run_trip_load(jobs.trips_table(spark, str(tmp_path)), lake, mode="resume").count() == 5
    landed.limit(9).write.mode("overwrite").parquet(path)
    assert layers.run_trip_load(jobs.trips_table(spark, str(tmp_path)), lake, mode="resume").count() == 9


def test_streams_read_a_folder_of_part_files(spark, landed, tmp_path):
    landed.repartition(4).write.parquet(str(tmp_path / "trip_history.parquet"))
    assert jobs.stream_gold_trips(spark, str(tmp_path)).count() == landed.count()


def test_waits_ignore_the_session_zone(spark):
    times = "SELECT timestamp_ntz'2018-11-04 00:30:00' AS a, timestamp_ntz'2018-11-04 01:10:00' AS b"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.sql(times).select(elapsed_seconds("a", "b")).first()[0] == 2400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ordinary_csv_keeps_quotes_line_breaks_and_backslashes(spark, tmp_path):
    # An address made up for the test, with everything that CSV must quote.
    address = 'Rua "A", 3\nfundos\\'
    row = {c: "1" if c in ("distance", "fare_amount") or "_l" in c else "x" for c in EXPORT_COLUMNS}
    row["begintrip_address"] = '"' + address.replace('"', '""') + '"'
    row["fare_amount"] = "7.5"
    text = ",".join(EXPORT_COLUMNS) + "\n" + ",".join(row[c] for c in EXPORT_COLUMNS) + "\n"
    (tmp_path / "trips_data_user3.csv").write_text(text, encoding="utf-8")
    trips = landed_csv_trips(spark, str(tmp_path))
    assert trips.select("source_id", "begintrip_address", "fare_amount").collect() == [(3, address, 7.5)]
    assert trips.select("fare_amount").collect() == [(7.5,)]
    shutil.copy(tmp_path / "trips_data_user3.csv", tmp_path / "maria_trips.csv")
    with pytest.raises(Exception, match="maria_trips.csv"):
        landed_csv_trips(spark, str(tmp_path)).select("source_id").collect()


def test_a_missing_export_column_is_reported(spark, landed, tmp_path):
    landed.drop("fare_amount").limit(1).write.parquet(str(tmp_path / "trip_history.parquet"))
    found = {r["column_name"]: r["present"] for r in jobs.required_columns_check(spark, str(tmp_path)).collect()}
    assert len(found) == 15 and [c for c, there in found.items() if not there] == ["fare_amount"]
    with pytest.raises(Exception, match="fare_amount"):
        jobs.silver_trips(spark, str(tmp_path))
