"""Results stay exact when one rider (and one group of copies) holds a third of all rows.

The skewed tables are derived from the odd tables with Spark: every source-4 row
is copied three times under one business rider id.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, duck

from ridelake import jobs
from ridelake.plans import reference_sql as sql
from ridelake.plans.trips import LANDING_COLUMNS
from ridelake.session import run_dir

HOT_RIDER = 4_242_424_242


@pytest.fixture(scope="module")
def skewed_dir(spark):
    folder = run_dir(spark, "skewed")
    trips = jobs.trips_table(spark, data_dir("odd"))
    hot = trips.where("source_id = 4").withColumn("rider_id", F.lit(HOT_RIDER).cast("long"))
    skewed = trips.unionByName(hot).unionByName(hot).unionByName(hot).select(*LANDING_COLUMNS)
    skewed.write.parquet(f"{folder}/trip_history.parquet")
    riders = jobs.riders_table(spark, data_dir("odd"))
    riders.write.parquet(f"{folder}/riders.parquet")
    jobs.catalog_table(spark, data_dir("odd")).write.parquet(f"{folder}/product_catalog.parquet")
    total = skewed.count()
    assert skewed.where(F.col("rider_id") == HOT_RIDER).count() * 3 > total
    return folder.removeprefix("file:")


CASES = [
    (jobs.trips_by_rider_type, sql.TRIPS_BY_RIDER_TYPE_SQL),
    (jobs.rider_trip_counts, sql.RIDER_TRIP_COUNTS_SQL),
    (jobs.orphan_trip_riders, sql.ORPHAN_TRIP_RIDERS_SQL),
    (jobs.dedup_trip_exports, sql.DEDUP_TRIP_EXPORTS_SQL),
    (jobs.duplicate_trip_rows, sql.DUPLICATE_TRIP_ROWS_SQL),
    (jobs.monthly_trips_by_product, sql.MONTHLY_TRIPS_BY_PRODUCT_SQL),
    (jobs.gold_trips, sql.GOLD_TRIPS_SQL),
]


@pytest.mark.parametrize("job, reference", CASES, ids=[j.__name__ for j, _ in CASES])
def test_exact_under_skew(spark, skewed_dir, job, reference):
    assert_same_rows(job(spark, skewed_dir), duck(reference, skewed_dir))
