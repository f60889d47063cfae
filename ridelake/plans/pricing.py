"""What trips should cost: by the catalog's price cards, and by what past trips cost."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.numbers import miles_to_km
from ridelake.functions.text import spelling_key
from ridelake.functions.times import elapsed_seconds, ntz_literal, parse_time_text
from ridelake.operators.rows import keep_latest

COMPLETED = "status = 'completed'"
#: Places of the hashed feature vector; texts of any number of spellings fit in it.
FEATURES = 4096


def currency_code(currency: str) -> Column:
    """Currency in upper case without outer spaces; a missing one is Brazilian."""
    return F.coalesce(F.upper(F.trim(currency)), F.lit("BRL"))


def trip_minutes() -> Column:
    """Minutes from begin to drop-off; null if either doesn't parse."""
    return elapsed_seconds(parse_time_text("begin_trip_time"), parse_time_text("dropoff_time")) / 60


def trips_against_price_cards(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Completed trips with the fare that their product's card in their city gives.

    Of several active cards the one changed last counts, then the greatest id.  City
    spellings are folded once each, not per trip: the trips join a small table of the
    spellings and products that have a card, so every trip stays one row.
    """
    trips = raw.where(COMPLETED)
    cards = (
        catalog.where("active AND product_code IS NOT NULL")
        .select(
            F.col("product_code").alias("product_type"),
            spelling_key(F.col("city")).alias("city_key"),
            "modified_date",
            "product_id",
            "base_fare",
            "per_km",
            "per_minute",
        )
        .where("city_key IS NOT NULL")
    )
    best = keep_latest(cards, ["product_type", "city_key"], ["modified_date", "product_id"])
    spellings = trips.select("city").distinct().where("city IS NOT NULL").withColumn("city_key", spelling_key(F.col("city")))
    spelt = spellings.join(best, "city_key").drop("city_key", "modified_date")
    expected = (
        F.col("base_fare")
        + F.col("per_km") * miles_to_km("distance")
        + F.col("per_minute") * trip_minutes()
    )
    charged_in_brl = F.when(currency_code("fare_currency") == "BRL", F.col("fare_amount"))
    return (
        trips.join(spelt, ["city", "product_type"], "left")
        .withColumn("expected_fare", expected)
        .select(
            "rider_id",
            "source_id",
            "exported_at",
            "city",
            "product_type",
            "request_time",
            "product_id",
            "fare_amount",
            "expected_fare",
            (charged_in_brl - F.col("expected_fare")).alias("fare_difference"),
        )
    )


def _fare_features(trips: DataFrame) -> DataFrame:
    """What a trip's price depends on; missing values are null, which the hasher leaves out.

    Prices are products of parts (length, product, city), so lengths enter as logarithms.
    """
    far = F.log(F.when(F.col("distance") > 0, F.col("distance")) + 0.5)
    long = F.log(F.when(trip_minutes() > 0, trip_minutes()) + 2)
    return trips.withColumns(
        {
            "far": far,
            "far_squared": far * far,
            "long": long,
            "far_alone": F.when(long.isNull(), far),
            "long_alone": F.when(far.isNull(), long),
            "known": F.concat(far.isNotNull().cast("string"), long.isNotNull().cast("string")),
            "product": F.lower(F.regexp_replace("product_type", " ", "")),
            "place": F.lower(F.trim("city")),
            "money": currency_code("fare_currency"),
        }
    )


FEATURE_COLUMNS = ["far", "far_squared", "long", "far_alone", "long_alone", "known", "product", "place", "money"]


def learn_fares(past: DataFrame) -> PipelineModel:
    """Learn what trips cost from the fares of ``past`` trips; refunds teach nothing.

    A linear model of the fare's logarithm under the Huber loss, which extreme fares and
    distances hardly move.  Spark fits it over all rows, wherever they lie.
    """
    rows = _fare_features(past).where("fare_amount > 0").withColumn("log_fare", F.log("fare_amount"))
    hasher = FeatureHasher(inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=FEATURES)
    line = LinearRegression(featuresCol="features", labelCol="log_fare", predictionCol="log_estimate", loss="huber", regParam=1e-4, maxIter=40, tol=1e-5)
    return Pipeline(stages=[hasher, line]).fit(rows.select("log_fare", *FEATURE_COLUMNS))


def fare_forecast(raw: DataFrame, since: str = "2023-01-01 00:00:00") -> DataFrame:
    """Estimated fare of every completed trip requested at ``since`` or later.

    Learns from the completed trips before that alone.  Trips without a readable request
    time are neither learnt from nor estimated.
    """
    trips = raw.where(COMPLETED).withColumn("request_ts", parse_time_text("request_time"))
    model = learn_fares(trips.where(F.col("request_ts") < ntz_literal(since)))
    later = trips.where(F.col("request_ts") >= ntz_literal(since))
    return model.transform(_fare_features(later)).select(
        "rider_id", "exported_at", "request_time", "fare_amount", F.exp("log_estimate").alias("predicted_fare")
    )
