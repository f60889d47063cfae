"""A star schema of trips for reporting tools, kept up to date export by export.

One fact per trip points at dimension tables of dates, cities, products, statuses and
riders.  A trip's id is made from what identifies it, so later exports of the same trip find
it again, and reports that hold ids stay valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.text import spelling_key
from ridelake.functions.times import weekday_pt
from ridelake.operators.rows import keep_latest
from ridelake.plans.accounts import TRIP_IDENTITY
from ridelake.plans.quality import dedup_trip_exports
from ridelake.plans.trips import typed_trips
from ridelake.sinks.tables import read_table, replace_table, table_exists

DIMENSIONS = ("dates", "cities", "products", "statuses", "riders")


def trip_id(trips: DataFrame) -> Column:
    """The same text for all exports of a trip, whatever fare they give, and for no other trip."""
    types = dict(trips.dtypes)
    # Zero has two signs that compare as equal; a length before each value keeps columns apart.
    values = [F.col(c) + F.lit(0.0) if types[c] == "double" else F.col(c) for c in TRIP_IDENTITY]
    texts = [v.cast("string") for v in values]
    return F.md5(F.concat(*(F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"))


def trip_facts(exports: DataFrame) -> DataFrame:
    """One fact per trip of ``exports``, with the keys of its dimensions."""
    newest = dedup_trip_exports(exports)
    named = newest.withColumns({"trip_id": trip_id(newest), "fare": F.col("fare_amount"), "spelling": F.col("city")})
    facts = typed_trips(named).select(
        "trip_id",
        "rider_id",
        "exported_at",
        "spelling",
        F.col("TipoProduto").alias("product"),
        F.col("StatusCorrida").alias("status"),
        F.to_date("DataSolicitacao").alias("request_date"),
        (F.col("wait_seconds") / 60).alias("wait_minutes"),
        F.col("DistanciaPercorridaEmKM").alias("distance_km"),
        F.col("fare").alias("fare_amount"),
    )
    # Spellings are folded once each, not per trip.
    keys = facts.select("spelling").distinct().withColumn("city_key", spelling_key(F.col("spelling")))
    return facts.join(keys, "spelling", "left").drop("spelling")


def add_exports(spark: SparkSession, namespace: str, exports: DataFrame, riders: DataFrame) -> None:
    """Add the trips of ``exports`` to the star schema in ``namespace``, and update those it has.

    The newest export of a trip counts, whatever the order in which exports are added.
    ``riders`` are all rider profiles as they are now.  Each table changes in one step.
    """

    def stored(name: str, new: DataFrame) -> DataFrame:
        table = f"{namespace}.{name}"
        return read_table(spark, table).select(*new.columns).unionByName(new) if table_exists(spark, table) else new

    spellings = exports.where("city IS NOT NULL").groupBy("city").agg(F.count("*").alias("rows"))
    spellings = stored("city_spellings", spellings).groupBy("city").agg(F.sum("rows").alias("rows"))
    replace_table(spellings.withColumn("city_key", spelling_key(F.col("city"))), f"{namespace}.city_spellings")
    order = Window.partitionBy("city_key").orderBy(F.desc("rows"), "city")
    cities = read_table(spark, f"{namespace}.city_spellings").withColumn("place", F.row_number().over(order)).where("place = 1")
    replace_table(cities.select("city_key", "city"), f"{namespace}.cities")

    facts = keep_latest(stored("trips", trip_facts(exports)), ["trip_id"], ["exported_at", "fare_amount"])
    replace_table(facts, f"{namespace}.trips")
    facts = read_table(spark, f"{namespace}.trips")
    day = F.col("request_date")
    dates = facts.select("request_date").distinct().where(day.isNotNull())
    calendar = {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day), "weekday": weekday_pt(day)}
    replace_table(dates.withColumns(calendar), f"{namespace}.dates")
    for name, column in (("products", "product"), ("statuses", "status")):
        replace_table(facts.select(column).distinct().where(F.col(column).isNotNull()), f"{namespace}.{name}")
    replace_table(riders.select("rider_id", "rider_type", "home_city", "signup_at"), f"{namespace}.riders")


def trips_with_dimensions(spark: SparkSession, namespace: str) -> DataFrame:
    """Every fact with its dimensions' values; none is lost for a missing one."""
    facts = read_table(spark, f"{namespace}.trips")
    return (
        facts.join(read_table(spark, f"{namespace}.riders").select("rider_id", "rider_type"), "rider_id", "left")
        .join(read_table(spark, f"{namespace}.cities"), "city_key", "left")
        .select(
            "trip_id", "rider_id", "rider_type", "exported_at", "city", "product", "status", "request_date", "wait_minutes", "distance_km", "fare_amount"
        )
    )
