"""Bronze / silver / gold loads: write modes, per-source tables, resume, reconciliation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir, rows_of

from ridelake import jobs
from ridelake.operators.columns import MissingColumnsError
from ridelake.plans import layers
from ridelake.plans.trips import LANDING_COLUMNS, SILVER_COLUMNS, clean_trips, gold_record, owned_trips
from ridelake.sinks.parts import short_name
from ridelake.sinks.tables import TableExistsError, read_table


@pytest.fixture
def landed(spark):
    return jobs.trips_table(spark, data_dir("odd"))


def _snapshot(spark, lake):
    names = [lake.bronze_table, lake.silver_table, lake.gold_table]
    names += [lake.bronze_source(n) for n in lake.sources] + [lake.silver_source(n) for n in lake.sources]
    return {n: rows_of(read_table(spark, n)) for n in names}


def test_each_source_table_holds_its_own_rows(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    layers.load_bronze(landed, lake)
    for n in lake.sources:
        view = read_table(spark, lake.bronze_source(n))
        assert view.columns == LANDING_COLUMNS
        assert view.where(F.col("source_id") != n).count() == 0
        assert view.count() == landed.where(F.col("source_id") == n).count()


def test_silver_source_tables_have_eleven_columns(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    layers.load_bronze(landed, lake)
    layers.load_silver(lake, spark)
    for n in lake.sources:
        assert read_table(spark, lake.silver_source(n)).columns == SILVER_COLUMNS


def test_default_mode_refuses_existing_tables_before_writing(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    layers.run_trip_load(landed, lake)
    before = _snapshot(spark, lake)
    with pytest.raises(TableExistsError):
        layers.run_trip_load(landed.limit(5), lake)
    assert _snapshot(spark, lake) == before


def test_replace_mode_rerun_leaves_same_tables(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    layers.run_trip_load(landed, lake, mode="replace")
    first = _snapshot(spark, lake)
    layers.run_trip_load(landed, lake, mode="replace")
    assert _snapshot(spark, lake) == first


def test_gold_equals_cleaned_input_and_counts_add_up(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    gold = layers.run_trip_load(landed, lake)
    assert gold.columns == SILVER_COLUMNS
    assert rows_of(gold) == rows_of(gold_record(clean_trips(landed)))
    counts = {r["source_id"]: (r["bronze_rows"], r["silver_rows"]) for r in layers.layer_row_counts(lake, spark).collect()}
    for n in lake.sources:
        expected = landed.where(F.col("source_id") == n).count()
        assert counts[n] == (expected, expected)
    assert gold.count() == landed.count()


def test_failed_gold_replace_keeps_previous_gold(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    layers.run_trip_load(landed, lake)
    before = rows_of(read_table(spark, lake.gold_table))
    broken = landed.withColumn("city", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        layers.run_trip_load(broken, lake, mode="replace")
    assert rows_of(read_table(spark, lake.gold_table)) == before


def _half_written(table, rows, load_id):
    """Leave a load's table as a killed driver leaves it: some sources written, none shown."""
    name = f"{table.base}__{short_name(load_id)}_half"
    table.begin(name)
    table.insert(rows.where("source_id >= 4"), name)


STOPS = ["nothing", "half_bronze", "bronze", "half_silver", "silver", "half_gold", "gold", "bronze_shown", "silver_shown"]


def _stop_load(spark, landed, lake, load_id, stop):
    """Run a load up to ``stop``, and no step further."""
    rows = landed.select(*LANDING_COLUMNS)
    steps = [
        ("bronze", lake.bronze_parts(spark), rows),
        ("silver", lake.silver_parts(spark), owned_trips(rows)),
        ("gold", lake.gold_parts(spark), owned_trips(rows)),
    ]
    written = []
    for name, table, made in steps if stop != "nothing" else []:
        if stop == f"half_{name}":
            return _half_written(table, made, load_id)
        written.append((name, table, table.write(made, load_id)))
        if stop == name:
            return
    for name, table, parts in written:
        table.put(parts, load_id)
        if stop == f"{name}_shown":
            return


@pytest.mark.parametrize("stop_after", STOPS)
def test_resume_after_a_stop_matches_one_clean_run(spark, landed, stop_after):
    reference = layers.Lakehouse.scratch(spark, "ref")
    layers.run_trip_load(landed, reference)
    expected = _snapshot(spark, reference)

    lake = layers.Lakehouse.scratch(spark, "t")
    _stop_load(spark, landed, lake, layers.load_id_of(landed), stop_after)

    layers.run_trip_load(landed, lake, mode="resume")
    got = _snapshot(spark, lake)
    rename = {getattr(reference, k): getattr(lake, k) for k in ("bronze_table", "silver_table", "gold_table")}
    for n in lake.sources:
        rename[reference.bronze_source(n)] = lake.bronze_source(n)
        rename[reference.silver_source(n)] = lake.silver_source(n)
    for ref_name, rows in expected.items():
        assert got[rename[ref_name]] == rows, ref_name


def test_missing_export_column_stops_silver_naming_it(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    with pytest.raises(MissingColumnsError, match="fare_currency"):
        layers.run_trip_load(landed.drop("fare_currency"), lake)
    with pytest.raises(MissingColumnsError, match="city, status"):
        clean_trips(landed.drop("city", "status"))


def test_unknown_write_mode_is_refused(spark, landed):
    with pytest.raises(ValueError):
        layers.run_trip_load(landed, layers.Lakehouse.scratch(spark, "t"), mode="append")


def test_bronze_create_twice_is_error_and_first_load_intact(spark, landed):
    lake = layers.Lakehouse.scratch(spark, "t")
    layers.load_bronze(landed, lake)
    before = rows_of(layers.bronze_rows(lake, spark))
    with pytest.raises(TableExistsError):
        layers.load_bronze(landed.limit(3), lake)
    assert rows_of(layers.bronze_rows(lake, spark)) == before


def test_products_job_promotes_then_filters_and_reruns(spark):
    from ridelake.plans import products
    from ridelake.sinks.tables import create_table, table_exists

    catalog = jobs.catalog_table(spark, data_dir("odd"))
    lake = layers.Lakehouse.scratch(spark, "p")
    create_table(catalog, f"{lake.bronze}.products_test")
    first = rows_of(products.silver_products(spark, lake.bronze, lake.silver))
    assert not table_exists(spark, f"{lake.bronze}.products_test")
    assert table_exists(spark, f"{lake.bronze}.products")
    second = rows_of(products.silver_products(spark, lake.bronze, lake.silver))
    assert first == second
    stamp = F.lit("2005-07-01 00:00:00").cast("timestamp_ntz")
    expected = catalog.where(F.col("modified_date").isNotNull() & (F.col("modified_date") != stamp))
    assert first == rows_of(expected)


def test_rows_of_an_unconfigured_source_are_never_left_out(spark, landed):
    # A made-up sixth landing source: its rows must reach every layer and gold.
    extra = landed.where("source_id = 2").limit(7).withColumn("source_id", F.lit(7).cast("int"))
    with_extra = landed.unionByName(extra)
    lake = layers.Lakehouse.scratch(spark, "t")
    gold = layers.run_trip_load(with_extra, lake)
    assert gold.count() == with_extra.count()
    assert read_table(spark, lake.bronze_source(7)).count() == 7
    assert read_table(spark, lake.silver_source(7)).count() == 7
    assert rows_of(layers.bronze_rows(lake, spark)) == rows_of(with_extra.select(*LANDING_COLUMNS))


def test_written_files_are_clustered_by_request_date(spark, landed):
    import glob

    import pyarrow.parquet as pq

    lake = layers.Lakehouse.scratch(spark, "t")
    layers.run_trip_load(landed, lake)
    for namespace in (lake.gold, lake.silver):
        location = spark.catalog.getDatabase(namespace).locationUri
        files = glob.glob(location.removeprefix("file:") + "/**/*.parquet", recursive=True)
        assert files
        for path in files:
            data = pq.read_table(path, columns=["AnoViagem", "DiaViagem"]).to_pylist()
            keys = [(r["AnoViagem"] is not None, r["AnoViagem"] or 0, r["DiaViagem"] or 0) for r in data]
            assert keys == sorted(keys), path


@pytest.mark.parametrize("mode", ["error", "replace", "resume"])
def test_load_failing_mid_write_can_be_rerun(spark, landed, mode):
    lake = layers.Lakehouse.scratch(spark, "t")
    # Tasks holding source 4 fail part-way, as if their executor were lost.
    crashing = landed.where(
        F.coalesce(F.when(F.col("source_id") == 4, F.raise_error(F.lit("executor lost"))).cast("boolean"), F.lit(True))
    )
    with pytest.raises(Exception):
        layers.run_trip_load(crashing, lake, mode=mode, load_id="first")
    gold = layers.run_trip_load(landed, lake, mode=mode, load_id="second")
    assert rows_of(gold) == rows_of(gold_record(clean_trips(landed)))


@pytest.mark.parametrize("stop", ["half_silver", "gold"])
def test_what_a_hard_stop_left_never_shows_and_is_cleaned_up(spark, landed, stop):
    lake = layers.Lakehouse.scratch(spark, "t")
    layers.run_trip_load(landed.where("source_id <= 3"), lake, mode="replace", load_id="earlier")
    _stop_load(spark, landed, lake, "stopped", stop)
    assert read_table(spark, lake.gold_table).count() == landed.where("source_id <= 3").count()

    layers.run_trip_load(landed, lake, mode="resume", load_id="stopped")
    assert rows_of(layers.silver_rows(lake, spark)) == rows_of(clean_trips(landed))
    assert rows_of(read_table(spark, lake.gold_table)) == rows_of(gold_record(clean_trips(landed)))
    layers.clean_up(lake, spark, abandoned_after=0)
    assert layers.stored_rows(lake, spark).where("table_rows <> stored_rows").count() == 0
    names = {t.name for t in spark.catalog.listTables(lake.silver) if not t.isTemporary}
    assert len([n for n in names if "__" in n]) == 1


def test_layers_need_distinct_namespaces():
    with pytest.raises(ValueError):
        layers.Lakehouse(bronze="lake", silver="lake", gold="gold")
