"""The command-line entry point drives the same jobs."""

from __future__ import annotations

from support import data_dir, rows_of

from ridelake.__main__ import main
from ridelake.plans.trips import clean_trips, gold_record, read_landed_trips
from ridelake.session import new_token, run_dir
from ridelake.sinks.tables import ensure_namespace, read_table


def test_load_then_report(spark, capsys):
    prefix = f"cli_{new_token()}"
    root = run_dir(spark, "cli")
    for layer in ("b", "s", "g"):
        ensure_namespace(spark, f"{prefix}_{layer}", f"{root}/{layer}.db")
    names = ["--bronze", f"{prefix}_b", "--silver", f"{prefix}_s", "--gold", f"{prefix}_g"]
    landed = f"{data_dir('odd')}/trip_history.parquet"
    expected = rows_of(gold_record(clean_trips(read_landed_trips(spark, landed))))

    assert main(["load", "--landed", landed, *names], spark=spark) == 0
    assert rows_of(read_table(spark, f"{prefix}_g.trips")) == expected
    assert main(["load", "--landed", landed, "--mode", "replace", *names], spark=spark) == 0
    gold = read_table(spark, f"{prefix}_g.trips")
    assert rows_of(gold) == expected

    assert main(["report", "weekday_trip_counts", "--output", f"{prefix}_g.weekday", *names], spark=spark) == 0
    counts = read_table(spark, f"{prefix}_g.weekday")
    assert sum(r["trips"] for r in counts.collect()) == gold.count()
    assert "gold table" in capsys.readouterr().out


def test_stream_once_and_products(spark):
    from ridelake import jobs
    from ridelake.plans.layers import Lakehouse, bronze_rows
    from ridelake.sinks.tables import create_table

    prefix = f"cli_{new_token()}"
    root = run_dir(spark, "cli")
    for layer in ("b", "s", "g"):
        ensure_namespace(spark, f"{prefix}_{layer}", f"{root}/{layer}.db")
    names = ["--bronze", f"{prefix}_b", "--silver", f"{prefix}_s", "--gold", f"{prefix}_g"]
    landing = f"{root}/landing"
    trips = jobs.trips_table(spark, data_dir("sf0.001"))
    trips.write.parquet(f"{landing}/batch_000")

    args = ["stream", "--landing", landing, "--checkpoints", f"{root}/ck", "--once", *names]
    assert main(args, spark=spark) == 0
    lake = Lakehouse(bronze=f"{prefix}_b", silver=f"{prefix}_s", gold=f"{prefix}_g")
    assert rows_of(bronze_rows(lake, spark)) == rows_of(trips)
    assert read_table(spark, f"{prefix}_g.trips").count() == trips.count()
    assert main(args, spark=spark) == 0  # nothing new landed: nothing is appended twice
    assert read_table(spark, f"{prefix}_g.trips").count() == trips.count()

    create_table(jobs.catalog_table(spark, data_dir("sf0.001")), f"{prefix}_b.products_test")
    assert main(["products", *names], spark=spark) == 0
    assert read_table(spark, f"{prefix}_s.products_transform").count() > 0


def test_check_reports_a_load_that_lost_rows(spark, capsys):
    from ridelake import jobs
    from ridelake.plans import layers

    lake = layers.Lakehouse.scratch(spark, "chk")
    names = ["--bronze", lake.bronze, "--silver", lake.silver, "--gold", lake.gold]
    layers.run_trip_load(jobs.trips_table(spark, data_dir("sf0.001")), lake)
    assert main(["check", *names], spark=spark) == 0
    assert layers.check_load(lake, spark) == []
    # Simulate a broken silver table that lost source 3's rows.
    silver = lake.silver_parts(spark)
    state = silver.state()
    state.parts = [p for p in state.parts if p.source != 3]
    silver.publish(state)
    assert main(["check", *names], spark=spark) == 1
    assert "source 3: bronze has" in capsys.readouterr().out


def test_undo_erase_and_clean_up(spark, tmp_path):
    from ridelake import jobs
    from ridelake.plans import layers

    lake, trips = layers.Lakehouse.scratch(spark, "cli"), jobs.trips_table(spark, data_dir("sf0.001"))
    names = ["--bronze", lake.bronze, "--silver", lake.silver, "--gold", lake.gold]
    layers.run_trip_load(trips, lake)
    layers.run_trip_load(trips.where("source_id = 4").limit(1), lake, "replace", "june")
    assert main(["undo", "june", *names], spark=spark) == 0
    assert read_table(spark, lake.gold_table).count() == trips.count()
    asked = trips.select("rider_id").limit(1)
    asked.write.parquet(str(tmp_path / "asked"))
    assert main(["erase", "--riders", str(tmp_path / "asked"), *names], spark=spark) == 0
    assert main(["clean-up", *names], spark=spark) == 0
    kept = trips.join(spark.read.parquet(str(tmp_path / "asked")), "rider_id", "left_anti")
    assert read_table(spark, lake.gold_table).count() == kept.count() < trips.count()
    assert layers.stored_rows(lake, spark).where("stored_rows <> table_rows").count() == 0
