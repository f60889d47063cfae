"""Where trips begin and end: riders' places, a map that names nobody, zones of demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.times import parse_time_text
from ridelake.operators.rows import union_all
from ridelake.plans.quality import dedup_trip_exports

CELLS_PER_DEGREE = 100


def known_point(lat: str, lng: str) -> Column:
    """Whether both coordinates are there and not both zero, which exports write for none."""
    return F.col(lat).isNotNull() & F.col(lng).isNotNull() & ~((F.col(lat) == 0) & (F.col(lng) == 0))


def cell(degrees: str, per_degree: int) -> Column:
    return F.floor(F.col(degrees) * F.lit(float(per_degree)))


def rider_top_places(raw: DataFrame, places: int = 5) -> DataFrame:
    """The squares of a hundredth of a degree that each rider travels from and to most.

    Visits are counted per rider and square before riders are ranked, and each task passes
    on only its first few squares per rider, so an account with a great share of all trips
    never meets in one task.
    """
    visits = F.explode(
        F.array(
            F.struct(F.col("begintrip_lat").alias("lat"), F.col("begintrip_lng").alias("lng"), F.lit(1).alias("pickup")),
            F.struct(F.col("dropoff_lat").alias("lat"), F.col("dropoff_lng").alias("lng"), F.lit(0).alias("pickup")),
        )
    )
    counted = (
        dedup_trip_exports(raw).where("status = 'completed'").select("rider_id", visits.alias("visit"))
        .select("rider_id", "visit.*").where(known_point("lat", "lng"))
        .groupBy("rider_id", cell("lat", CELLS_PER_DEGREE).alias("lat_cell"), cell("lng", CELLS_PER_DEGREE).alias("lng_cell"))
        .agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"), F.count("*").alias("visits"))
    )
    order = Window.partitionBy("rider_id").orderBy(F.desc("visits"), "lat_cell", "lng_cell")
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    return ranked.select("rider_id", "rank", "lat_cell", "lng_cell", "pickups", "dropoffs", "visits")


def shareable_pickup_map(
    raw: DataFrame, least_riders: int = 5, cells_per_degree: Sequence[int] = (CELLS_PER_DEGREE, 10, 1)
) -> DataFrame:
    """Trips per request year and square, in squares just large enough for ``least_riders`` riders.

    Squares with fewer riders pass their trips on to the next larger ones; what even the
    largest can't hide is left out.  Trips are first counted per rider and square, so one
    rider's many trips weigh no more than one.
    """
    trips = dedup_trip_exports(raw).withColumn("year", F.year(parse_time_text("request_time")))
    squares = {n: (f"lat_{n}", f"lng_{n}") for n in cells_per_degree}
    keys = [
        c
        for n, (lat, lng) in squares.items()
        for c in (cell("begintrip_lat", n).alias(lat), cell("begintrip_lng", n).alias(lng))
    ]
    left = (
        trips.where(F.col("year").isNotNull() & known_point("begintrip_lat", "begintrip_lng"))
        .groupBy("year", "rider_id", *keys).agg(F.count("*").alias("trips"))
    )
    published = []
    for n, (lat, lng) in squares.items():
        area = ["year", lat, lng]
        shown = left.groupBy(*area).agg(
            F.sum("trips").alias("trips"), F.count_distinct("rider_id").alias("riders")
        ).where(F.col("riders") >= least_riders)
        published.append(
            shown.select(
                "year", F.lit(n).alias("cells_per_degree"), F.col(lat).alias("lat_cell"), F.col(lng).alias("lng_cell"), "trips", "riders"
            )
        )
        left = left.join(shown.select(*area), area, "left_anti")
    return union_all(published)


def pickup_zones(raw: DataFrame, zones: int = 20, starts: int = 3) -> DataFrame:
    """Divide all pickups into ``zones`` around the centres where demand gathers.

    Spark's k-means runs over distinct points weighted by their pickups, from several
    starts; the best result is kept.  With no more distinct points than zones, each is one.
    """
    trips = dedup_trip_exports(raw).where(known_point("begintrip_lat", "begintrip_lng"))
    points = trips.groupBy(F.col("begintrip_lat").alias("lat"), F.col("begintrip_lng").alias("lng")).agg(
        F.count("*").cast("double").alias("pickups")
    )
    points = VectorAssembler(inputCols=["lat", "lng"], outputCol="point").transform(points).persist()
    if points.limit(zones + 1).count() <= zones:
        found = points.select(F.col("lat").alias("centre_lat"), F.col("lng").alias("centre_lng"), F.col("pickups").cast("long").alias("trips"))
    else:
        # Centres that move by less than a ten-thousandth of a degree are those of their pickups.
        kmeans = KMeans(featuresCol="point", predictionCol="zone", weightCol="pickups", k=zones, maxIter=200, tol=1e-4, initSteps=5)
        best = min((kmeans.setSeed(seed).fit(points) for seed in range(starts)), key=lambda model: model.summary.trainingCost)
        centres = [(n, float(lat), float(lng)) for n, (lat, lng) in enumerate(best.clusterCenters())]
        centres = points.sparkSession.createDataFrame(centres, "zone int, centre_lat double, centre_lng double")
        counted = best.transform(points).groupBy("zone").agg(F.sum("pickups").cast("long").alias("trips"))
        found = counted.join(centres, "zone").drop("zone")
    order = Window.orderBy(F.desc("trips"), "centre_lat", "centre_lng")  # as many rows as zones
    return found.select(F.row_number().over(order).alias("zone"), "centre_lat", "centre_lng", "trips")
