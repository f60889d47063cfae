"""Physical plan checks: the loads stay narrow and codegen'd, scans are pruned."""

from __future__ import annotations

import contextlib
import io
import re

from support import data_dir

from ridelake import jobs
from ridelake.plans import layers, quality, reports
from ridelake.plans.trips import clean_trips


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schema(plan: str) -> list[str]:
    found = re.search(r"ReadSchema: struct<(.*)>", plan)
    assert found, plan
    return [part.split(":")[0] for part in re.split(r",(?![^<]*>)", found.group(1))]


def test_silver_is_narrow_and_codegen_only(spark):
    plan = plan_of(clean_trips(jobs.trips_table(spark, data_dir("sf0.001"))))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "* Project" in plan  # the starred operator runs inside whole-stage codegen


def test_gold_reads_only_the_columns_it_needs(spark):
    plan = plan_of(jobs.gold_trips_frame(spark, data_dir("sf0.001")))
    assert sorted(read_schema(plan)) == sorted(
        ["source_id", "city", "product_type", "status", "request_time", "begin_trip_time", "distance", "fare_amount"]
    )


def test_stamp_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.exclude_timestamp(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(modified_date), Not(EqualTo(modified_date," in plan


def test_reports_aggregate_map_side(spark):
    gold = jobs.gold_trips_frame(spark, data_dir("sf0.001"))
    for df in (reports.monthly_spend(gold), reports.wait_by_city(gold), reports.status_share_by_product(gold)):
        plan = plan_of(df)
        assert "partial_" in plan


def _node_ids(plan: str, pattern: str) -> list[int]:
    return [int(m.group(1)) for m in re.finditer(pattern, plan, flags=re.S)]


def test_rider_joins_aggregate_before_joining(spark):
    trips = jobs.trips_table(spark, data_dir("sf0.001"))
    riders = jobs.riders_table(spark, data_dir("sf0.001"))
    for df in (quality.trips_by_rider_type(trips, riders), quality.rider_trip_counts(trips, riders)):
        plan = plan_of(df)
        per_rider = _node_ids(plan, r"\((\d+)\) HashAggregate[^\n]*\nInput[^\n]*\nKeys \[1\]: \[rider_id")
        joins = _node_ids(plan, r"\((\d+)\) (?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)")
        # Formatted plans number children before parents: the per-rider
        # aggregate must sit below the join.
        assert per_rider and joins and min(per_rider) < min(joins), plan


def test_source_table_prunes_partitions(spark):
    lake = layers.Lakehouse.scratch(spark, "plan")
    trips = jobs.trips_table(spark, data_dir("sf0.001"))
    layers.load_bronze(trips, lake)
    layers.load_bronze(trips.where("source_id = 4").limit(4), lake, mode="replace")
    plan = plan_of(spark.table(lake.bronze_source(4)))
    # Of both loads, only the later one's files of source 4 are read.
    read = re.findall(r"Location: \S+ \[([^]]*)\]", plan)
    assert sorted(p.rpartition("/")[2] for p in read) == ["", "source_id=4"], plan


def test_gold_reads_silver_in_one_scan(spark):
    lake = layers.Lakehouse.scratch(spark, "plan")
    layers.load_bronze(jobs.trips_table(spark, data_dir("sf0.001")), lake)
    layers.load_silver(lake, spark)
    plan = plan_of(layers.gold_frame(lake, spark))
    assert plan.count("Scan parquet") == plan.count("* ColumnarToRow") + 1 == 2, plan
    assert "Exchange" not in plan and "Union" not in plan


def test_bucketed_riders_join_without_shuffling_profiles(spark):
    from ridelake.sinks.tables import create_table, read_table

    lake = layers.Lakehouse.scratch(spark, "plan")
    name = f"{lake.bronze}.riders"
    create_table(jobs.riders_table(spark, data_dir("sf0.001")), name, bucket_by=(8, ["rider_id"]))
    trips = jobs.trips_table(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(quality.rider_trip_counts(trips, read_table(spark, name)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    # One exchange: trips per rider; the bucketed profile side is read in place.
    assert plan.count("Exchange (") == 1, plan
    assert "Bucketed: true" in plan
