"""Quality checks and approximate statistics against brute-force answers.

Small frames built here include odd rows (NULL keys, repeated rows, re-exports
with a corrected or missing fare); the approximate queries are held to their
error bounds against exact answers computed in pandas.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from support import data_dir, rows_of

from ridelake import jobs
from ridelake.operators.rows import keep_latest
from ridelake.plans import quality, reports
from ridelake.plans.trips import LANDING_COLUMNS


def test_keep_latest_picks_newest_then_greatest_fare_nulls_last(spark):
    rows = [
        ("a", 1, 10.0),
        ("a", 2, None),
        ("a", 2, 7.0),  # newest export, fare corrected
        ("b", 1, None),
        ("b", 1, None),  # identical repeat
        (None, 3, 1.0),
        (None, 3, 2.0),  # NULL key groups with NULL key
    ]
    df = spark.createDataFrame(rows, "k string, at int, fare double")
    got = sorted(keep_latest(df, ["k"], ["at", "fare"]).collect(), key=lambda r: str(r["k"]))
    assert [tuple(r) for r in got] == [(None, 3, 2.0), ("a", 2, 7.0), ("b", 1, None)]


def _pandas(df):
    return df.toPandas()


def test_dedup_matches_brute_force(spark):
    trips = jobs.trips_table(spark, data_dir("odd"))
    got = quality.dedup_trip_exports(trips)
    pdf = _pandas(trips.select(*LANDING_COLUMNS))
    key = [c for c in LANDING_COLUMNS if c not in ("exported_at", "fare_amount")]
    ordered = pdf.assign(_fare=pdf["fare_amount"].fillna(-math.inf)).sort_values(
        ["exported_at", "_fare"], ascending=False, kind="mergesort"
    )
    expected = ordered.groupby(key, dropna=False, sort=False).head(1).drop(columns="_fare")
    assert got.columns == LANDING_COLUMNS
    assert rows_of(got) == rows_of(expected[LANDING_COLUMNS])


def test_quarantine_plus_passing_rows_equal_input(spark):
    trips = jobs.trips_table(spark, data_dir("odd"))
    bad = quality.quarantine_bad_trips(trips)
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"bad_request_time", "unknown_product", "unknown_status"}
    assert bad.count() + quality.passing_trips(trips).count() == trips.count()
    assert bad.where("reason = 'unknown_product' AND request_time IS NULL").count() == 0


def test_city_key_laws(spark):
    # Made-up spellings of one city: case, accents, decomposed form, padding.
    spellings = ["São Paulo", "SAO PAULO", " sao paulo ", "São Paulo", "são  paulo", "SÃO PAULO"]
    df = spark.createDataFrame([(s, 1, 1) for s in spellings] + [(None, 2, 1)], "city string, rider_id bigint, source_id int")
    out = quality.city_spellings(df).collect()
    assert {r["city_key"] for r in out} == {"sao paulo"}
    assert len(out) == len(spellings)


def _exact_rank_ok(values, q, returned, tolerance=0.01):
    """``returned`` is one of the values whose rank is within 1% of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.floor(tolerance * n))
    allowed = set(values[max(0, target - 1 - slack) : min(n, target + slack)])
    return returned in allowed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wait_quantiles_within_rank_bound(spark, folder):
    gold = jobs.gold_trips_frame(spark, data_dir(folder))
    waits = gold.select(F.col("TipoProduto").alias("product"), reports.wait_value().alias("w")).toPandas()
    out = reports.approx_wait_quantiles_by_product(gold).collect()
    for row in out:
        group = waits[waits["product"].isna()] if row["product"] is None else waits[waits["product"] == row["product"]]
        known = group["w"].dropna().tolist()
        assert row["waits_known"] == len(known)
        for q, col in ((0.5, "p50_wait"), (0.9, "p90_wait"), (0.99, "p99_wait")):
            if not known:
                assert row[col] is None
            else:
                assert _exact_rank_ok(known, q, row[col]), (row["product"], q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_within_rank_bound(spark, folder):
    gold = jobs.gold_trips_frame(spark, data_dir(folder))
    fares = gold.select(F.col("Cidade").alias("city"), reports.fare_value().alias("f")).toPandas()
    for row in reports.approx_fare_quantiles_by_city(gold).collect():
        group = fares[fares["city"].isna()] if row["city"] is None else fares[fares["city"] == row["city"]]
        known = group["f"].dropna().tolist()
        assert row["fares_known"] == len(known)
        for q, col in ((0.5, "p50_fare"), (0.95, "p95_fare")):
            if known:
                assert _exact_rank_ok(known, q, row[col]), (row["city"], q)
            else:
                assert row[col] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_riders_estimate_within_bound(spark, folder):
    trips = jobs.trips_table(spark, data_dir(folder))
    exact = {
        r["city"]: (r["trips"], r["riders"])
        for r in trips.groupBy("city").agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("rider_id").alias("riders")).collect()
    }
    for row in quality.approx_distinct_riders_by_city(trips).collect():
        trips_n, riders_n = exact[row["city"]]
        assert row["trips"] == trips_n
        assert abs(row["riders_estimate"] - riders_n) <= max(1, 0.05 * riders_n)


def test_late_rows_count_fractions_of_a_second(spark):
    # Made-up landings: exactly 90 days after the request, and half a second later.
    rows = [
        (1, 1, "2023-01-01 10:00:00 +0000 UTC", "2023-04-01 10:00:00"),
        (2, 1, "2023-01-01 10:00:00 +0000 UTC", "2023-04-01 10:00:00.5"),
        (3, 1, "not a date", "2030-01-01 00:00:00"),
        (4, 1, "2023-01-01 10:00:00", "2024-01-01 09:59:59"),
    ]
    df = spark.createDataFrame(rows, "rider_id bigint, source_id int, request_time string, at string").withColumn(
        "exported_at", F.col("at").cast("timestamp_ntz")
    )
    got = {r["rider_id"]: r["lag_days"] for r in quality.late_trip_rows(df).collect()}
    assert got == {2: 90, 4: 364}


def test_time_shapes_do_not_accept_a_trailing_newline(spark):
    from ridelake.plans.quality import time_shape

    # A newline is not the end of the text: the exact "+0000 UTC" layout no longer
    # matches, and what remains is an offset with a zone name that holds no space.
    texts = ["2023-01-01 10:00:00 +0000 UTC", "2023-01-01 10:00:00 +0000 UTC\n", "2023-03-11T09:00:00Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(time_shape(F.col("t"))).collect()]
    assert got == ["utc", "offset", "other"]
