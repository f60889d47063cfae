"""What accounts do over time: corrected fares, overlapping trips, clean rider profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.text import spelling_key
from ridelake.functions.times import parse_time_text
from ridelake.plans.pricing import currency_code
from ridelake.plans.quality import dedup_trip_exports
from ridelake.plans.trips import EXPORT_COLUMNS

TRIP_IDENTITY = ["rider_id", "source_id", *[c for c in EXPORT_COLUMNS if c != "fare_amount"]]
PROFILE_SPACE = " \t\n\r"


def fare_corrections(raw: DataFrame) -> DataFrame:
    """Every fare that the next export of the same trip changed.

    A trip is its rider, source and export columns except the fare.  Repeats of an export
    count once, with their greatest fare, before exports are compared in time order.
    """
    exports = raw.groupBy(*TRIP_IDENTITY, "exported_at").agg(F.max("fare_amount").alias("fare"))
    order = Window.partitionBy(*TRIP_IDENTITY).orderBy("exported_at")
    changes = exports.withColumns(
        {"previous_exported_at": F.lag("exported_at").over(order), "previous_fare": F.lag("fare").over(order)}
    ).where(F.col("previous_exported_at").isNotNull() & ~F.col("fare").eqNullSafe(F.col("previous_fare")))
    return changes.select(
        "rider_id",
        "source_id",
        "request_time",
        "previous_exported_at",
        "exported_at",
        "previous_fare",
        "fare",
        (F.col("fare") - F.col("previous_fare")).alias("fare_change"),
    )


def rider_statements(raw: DataFrame) -> DataFrame:
    """Monthly statement per rider and currency: new trips, fares charged, corrections, balance.

    A trip's first export books its fare, each later one the change since the export before,
    in the month that the export landed.  Closed months therefore never change.
    """
    exports = raw.groupBy(*TRIP_IDENTITY, "exported_at").agg(F.coalesce(F.max("fare_amount"), F.lit(0.0)).alias("fare"))
    before = F.lag("fare").over(Window.partitionBy(*TRIP_IDENTITY).orderBy("exported_at"))
    booked = exports.select(
        "rider_id",
        currency_code("fare_currency").alias("currency"),
        F.year("exported_at").alias("year"),
        F.month("exported_at").alias("month"),
        "fare",
        before.alias("before"),
    )
    first = F.col("before").isNull()
    months = booked.groupBy("rider_id", "currency", "year", "month").agg(
        F.count_if(first).alias("new_trips"),
        F.coalesce(F.sum(F.when(first, F.col("fare"))), F.lit(0.0)).alias("charged"),
        F.coalesce(F.sum(F.col("fare") - F.col("before")), F.lit(0.0)).alias("corrected"),
    )
    so_far = Window.partitionBy("rider_id", "currency").orderBy("year", "month")
    months = months.withColumn("balance", F.sum(F.col("charged") + F.col("corrected")).over(so_far))
    amounts = {name: F.round(name, 2) + F.lit(0.0) for name in ("charged", "corrected", "balance")}
    return months.withColumns(amounts)


def utc_moment(text: str) -> Column:
    """A time text as a UTC clock time: its clock less the first offset written behind it."""
    behind = F.substring(text, 20, 1_000_000)
    offset = [F.regexp_extract(behind, "([+-])([0-9]{2})([0-9]{2})", part) for part in (1, 2, 3)]
    minutes = F.coalesce(offset[1].try_cast("int") * 60 + offset[2].try_cast("int"), F.lit(0))
    shift = F.make_dt_interval(mins=F.when(offset[0] == "-", -minutes).otherwise(minutes))
    return parse_time_text(text) - shift


def peak_concurrent_trips(raw: DataFrame) -> DataFrame:
    """Per rider: completed trips, the most under way at one moment, and when first.

    Each begin adds a trip and each drop-off ends one.  Their running sum is taken within
    days and then over the days' totals, so that an account with a great share of all trips
    spreads over many tasks.
    """
    trips = (
        dedup_trip_exports(raw).where("status = 'completed'")
        .select("rider_id", utc_moment("begin_trip_time").alias("begin"), utc_moment("dropoff_time").alias("end"))
        .where("end > begin")
    )
    turns = F.explode(
        F.array(
            F.struct(F.col("begin").alias("at"), F.lit(1).alias("trips"), F.lit(1).alias("change")),
            F.struct(F.col("end").alias("at"), F.lit(0).alias("trips"), F.lit(-1).alias("change")),
        )
    )
    moments = (
        trips.select("rider_id", turns.alias("turn")).select("rider_id", "turn.*")
        .groupBy("rider_id", "at").agg(F.sum("trips").alias("trips"), F.sum("change").alias("change"))
        .withColumn("day", F.to_date("at"))
    )
    earlier = Window.partitionBy("rider_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("rider_id", "day").agg(F.sum("change").alias("change")).select(
        "rider_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("rider_id", "day").orderBy("at")
    running = moments.withColumn("running", F.sum("change").over(within)).join(days, ["rider_id", "day"])
    peak = F.min(F.struct((-F.col("before") - F.col("running")).alias("less"), "at"))
    return running.groupBy("rider_id").agg(F.sum("trips").alias("trips"), peak.alias("peak")).select(
        "rider_id", "trips", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def clean_riders(riders: DataFrame) -> DataFrame:
    """Rider profiles with tidy names, e-mails and phones, and the key of their home city.

    Phones become ``+55`` and the national number; other lengths give null, as do names and
    e-mails without a character.
    """
    name = F.btrim(F.regexp_replace("full_name", f"[{PROFILE_SPACE}]+", " "))
    email = F.lower(F.btrim("email", F.lit(PROFILE_SPACE)))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    size = F.length(digits)
    phone = F.when(size.isin(10, 11), F.concat(F.lit("+55"), digits)).when(
        size.isin(12, 13) & digits.startswith("55"), F.concat(F.lit("+"), digits)
    )
    return riders.select(
        "rider_id",
        F.nullif(name, F.lit("")).alias("full_name"),
        F.nullif(email, F.lit("")).alias("email"),
        phone.alias("phone"),
        "home_city",
        spelling_key(F.col("home_city")).alias("home_city_key"),
        "rider_type",
        "signup_at",
        "updated_at",
    )
