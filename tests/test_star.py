"""The star schema equals one built at once, and trips keep their ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, duck

from ridelake import jobs
from ridelake.plans import layers, star
from ridelake.plans.reference_sql import TRIP_STAR_SCHEMA_SQL
from ridelake.sinks.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_schema_matches_reference_sql(spark, folder):
    found = jobs.trip_star_schema(spark, data_dir(folder))
    ids = found.agg(F.count("*"), F.count_distinct("trip_id")).first()
    assert ids[0] == ids[1]
    found = found.drop("trip_id").withColumn("request_date", F.col("request_date").cast("string"))
    expected = f"SELECT * REPLACE (request_date::VARCHAR AS request_date) FROM ({TRIP_STAR_SCHEMA_SQL})"
    assert_same_rows(found, duck(expected, data_dir(folder)))


def test_later_exports_keep_trip_ids_and_dimension_values_stay_single(spark):
    trips, riders = jobs.trips_table(spark, data_dir("odd")), jobs.riders_table(spark, data_dir("odd"))
    namespace = layers.Lakehouse.scratch(spark, "star").gold
    star.add_exports(spark, namespace, trips, riders)
    before = {r["trip_id"]: r["fare_amount"] for r in read_table(spark, f"{namespace}.trips").collect()}
    corrected = trips.where("source_id = 2").withColumns({"exported_at": F.lit("2030-01-01").cast("timestamp_ntz"), "fare_amount": F.lit(1.25)})
    star.add_exports(spark, namespace, corrected, riders)
    after = {r["trip_id"]: r["fare_amount"] for r in read_table(spark, f"{namespace}.trips").collect()}
    assert set(after) == set(before)
    changed = {t for t in after if after[t] != before[t]}
    assert changed and {after[t] for t in changed} == {1.25}
    star.add_exports(spark, namespace, trips, riders)  # an older export changes nothing
    assert {r["trip_id"]: r["fare_amount"] for r in read_table(spark, f"{namespace}.trips").collect()} == after
    for name in star.DIMENSIONS:
        table = read_table(spark, f"{namespace}.{name}")
        assert table.count() == table.select(table.columns[0]).distinct().count(), name
