"""Analytics over gold trips.

Every report is a grouped aggregation over a handful of low-cardinality keys
(labels, calendar fields, cities), so Spark's partial aggregation collapses each
task's rows to one row per key before the shuffle: the shuffle is tiny whatever
the data size, and a hot key (one city holding half the trips) costs nothing
extra.  Ranked reports sort the already-aggregated rows only.

Gold stores fares and waits as text.  A fare is ``ValorPago`` read as a number
unless it is exactly the ``-1`` sentinel (a real ``-1.0`` fare counts); a wait is
``TempoDeEsperaViagem`` without thousands commas unless it is exactly ``-1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.numbers import text_number
from ridelake.plans.trips import MISSING_NUMBER, MISSING_TIME

# Accuracy of percentile sketches: rank error at most 1/1,000 of the group, ten times
# inside a 1% tolerance, with per-group sketches (shipped by every task) kept small.
QUANTILE_ACCURACY = 1_000


def fare_value() -> Column:
    """Fare as a double, NULL when missing."""
    return text_number(F.col("ValorPago"), MISSING_NUMBER)


def wait_value() -> Column:
    """Wait in minutes as a double, NULL when missing."""
    return text_number(F.col("TempoDeEsperaViagem"), MISSING_NUMBER)


def _count() -> Column:
    return F.count(F.lit(1))


def monthly_trips_by_product(gold: DataFrame) -> DataFrame:
    """Trips per request month and product label (NULL groups kept)."""
    return gold.groupBy(
        F.col("AnoViagem").alias("year"), F.col("MesVaigem").alias("month"), F.col("TipoProduto").alias("product")
    ).agg(_count().alias("trips"))


def monthly_spend(gold: DataFrame) -> DataFrame:
    """Trips, paid trips and total fare per request month."""
    fare = fare_value()
    return gold.groupBy(F.col("AnoViagem").alias("year"), F.col("MesVaigem").alias("month")).agg(
        _count().alias("trips"),
        F.count(fare).alias("paid_trips"),
        F.sum(fare).alias("total_fare"),
    )


def wait_by_city(gold: DataFrame) -> DataFrame:
    """Known waits per city text: count, mean, min and max minutes."""
    wait = wait_value()
    return gold.groupBy(F.col("Cidade").alias("city")).agg(
        _count().alias("trips"),
        F.count(wait).alias("waits_known"),
        F.avg(wait).alias("avg_wait"),
        F.min(wait).alias("min_wait"),
        F.max(wait).alias("max_wait"),
    )


def weekday_trip_counts(gold: DataFrame) -> DataFrame:
    """Trips per Portuguese weekday of the request."""
    return gold.groupBy(F.col("DiaDaSemana").alias("weekday")).agg(_count().alias("trips"))


def status_share_by_product(gold: DataFrame) -> DataFrame:
    """Share of each status label within each product label.

    The window runs over the aggregated (product, status) pairs only.
    """
    pairs = gold.groupBy(F.col("TipoProduto").alias("product"), F.col("StatusCorrida").alias("status")).agg(
        _count().alias("trips")
    )
    per_product = Window.partitionBy("product")
    return pairs.withColumn("share", F.col("trips") / F.sum("trips").over(per_product))


def distance_by_year(gold: DataFrame) -> DataFrame:
    """Kilometres per request year."""
    km = F.col("DistanciaPercorridaEmKM")
    return gold.groupBy(F.col("AnoViagem").alias("year")).agg(
        _count().alias("trips"),
        F.count(km).alias("trips_with_distance"),
        F.sum(km).alias("total_km"),
        F.avg(km).alias("avg_km"),
    )


def request_hour_profile(gold: DataFrame) -> DataFrame:
    """Trips per hour of the request clock, sentinel requests left out."""
    stamp = F.col("DataSolicitacao")
    hour = F.substring(stamp, 12, 2).try_cast("int")
    return (
        gold.where(stamp != F.lit(MISSING_TIME))
        .groupBy(hour.alias("hour"))
        .agg(_count().alias("trips"))
    )


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top ``n`` rows under ``order`` with ranks 1..n.

    ``orderBy().limit()`` is a per-partition top-n; the rank window then runs
    over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_days_top10(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` calendar days with the most requests."""
    days = (
        gold.where(F.col("AnoViagem").isNotNull())
        .groupBy(F.col("AnoViagem").alias("year"), F.col("DiaViagem").alias("day_of_year"))
        .agg(_count().alias("trips"))
    )
    order = [F.col("trips").desc(), F.col("year").asc(), F.col("day_of_year").asc()]
    return _ranked(days, order, n).select("rank", "year", "day_of_year", "trips")


def top_products_by_spend(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product labels with the largest total fares."""
    per_product = (
        gold.where(F.col("TipoProduto").isNotNull())
        .groupBy(F.col("TipoProduto").alias("product"))
        .agg(F.sum(fare_value()).alias("total_fare"), _count().alias("trips"))
    )
    order = [F.col("total_fare").desc_nulls_last(), F.col("product").asc()]
    return _ranked(per_product, order, n).select("rank", "product", "total_fare", "trips")


def fare_per_km_by_product(gold: DataFrame) -> DataFrame:
    """Average price per kilometre per product, over paid trips with distance > 0."""
    fare = fare_value()
    km = F.col("DistanciaPercorridaEmKM")
    priced = gold.where(fare.isNotNull() & (km > 0))
    out = priced.groupBy(F.col("TipoProduto").alias("product")).agg(
        _count().alias("trips"), F.sum(fare).alias("total_fare"), F.sum(km).alias("total_km")
    )
    return out.withColumn("fare_per_km", F.col("total_fare") / F.col("total_km"))


def approx_wait_quantiles_by_product(gold: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile wait per product (bounded-memory sketches)."""
    wait = wait_value()
    q = F.percentile_approx(wait, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = gold.groupBy(F.col("TipoProduto").alias("product")).agg(
        F.count(wait).alias("waits_known"), q.alias("_q")
    )
    return out.select(
        "product",
        "waits_known",
        F.col("_q")[0].alias("p50_wait"),
        F.col("_q")[1].alias("p90_wait"),
        F.col("_q")[2].alias("p99_wait"),
    )


def approx_fare_quantiles_by_city(gold: DataFrame) -> DataFrame:
    """Median and 95th percentile fare per city text (bounded-memory sketches)."""
    fare = fare_value()
    q = F.percentile_approx(fare, [0.5, 0.95], QUANTILE_ACCURACY)
    out = gold.groupBy(F.col("Cidade").alias("city")).agg(F.count(fare).alias("fares_known"), q.alias("_q"))
    return out.select("city", "fares_known", F.col("_q")[0].alias("p50_fare"), F.col("_q")[1].alias("p95_fare"))
