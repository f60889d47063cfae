"""Runnable jobs over a folder of landed tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
Parquet exports ``trip_history.parquet``, ``riders.parquet`` and
``product_catalog.parquet``, and returns a DataFrame.  Jobs that write tables do
so in fresh namespaces under the session's shared folder (``spark.checkpoint.dir``)
and return the tables read back, so repeated runs never collide.

Reports over gold trips build gold lazily from the landed exports with the same
cleaning spec the loads use (cleaning is row-local, so this equals reading the
gold table) and let Catalyst fuse cleaning and aggregation into one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.labels import recode_product as product_label
from ridelake.functions.labels import recode_status as status_label
from ridelake.functions.numbers import float32_text, miles_to_km
from ridelake.functions.times import elapsed_seconds, minutes_text, ntz_literal, parse_time_text, weekday_pt
from ridelake.operators.columns import column_presence
from ridelake.operators.rows import exclude_timestamp as drop_stamped_rows
from ridelake.operators.rows import preview_rows as ordered_preview
from ridelake.plans import accounts, layers, places, pricing, products, quality, reports, star
from ridelake.plans.trips import (
    EXPORT_COLUMNS,
    clean_trips,
    filled_trips,
    gold_record,
    read_landed_trips,
    typed_trips,
)
from ridelake.session import new_token, run_dir
from ridelake.sinks.tables import (
    create_table,
    ensure_namespace,
    overwrite_table,
    read_table,
    rename_table,
    replace_table,
)
from ridelake.sources.files import read_parquet
from ridelake.streaming import trips as streams


def rider_buckets(spark: SparkSession) -> tuple[int, list[str]]:
    """Bucketing of the bronze riders table: by rider id, one bucket per shuffle partition.

    Matching the session's shuffle partitions lets the other side of a rider
    join land in the same partitioning, so neither side is shuffled twice.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions")), ["rider_id"]


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_trips(spark, f"{data_dir}/trip_history.parquet")


def riders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/riders.parquet")


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/product_catalog.parquet")


def gold_trips_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows computed from the landed exports without writing tables."""
    return gold_record(clean_trips(trips_table(spark, data_dir)))


def _scratch_namespace(spark: SparkSession, purpose: str) -> str:
    ns = f"{purpose}_{new_token()}"
    ensure_namespace(spark, ns, f"{run_dir(spark, purpose)}/{ns}.db")
    return ns


# Landing and table lifecycle


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trip export per source in bronze and read all sources back."""
    lake = layers.Lakehouse.scratch(spark, "bronze")
    layers.load_bronze(trips_table(spark, data_dir), lake)
    return layers.bronze_rows(lake, spark)


def bronze_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the rider profile export as a bronze table and read it back.

    The table is bucketed by ``rider_id`` so joins of trips with profiles read
    it without a shuffle.
    """
    ns = _scratch_namespace(spark, "bronze")
    create_table(riders_table(spark, data_dir), f"{ns}.riders", bucket_by=rider_buckets(spark))
    return read_table(spark, f"{ns}.riders")


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rider profile Parquet export with its embedded schema."""
    return riders_table(spark, data_dir)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product catalog as a table, then read the whole table by name."""
    ns = _scratch_namespace(spark, "catalog")
    create_table(catalog_table(spark, data_dir), f"{ns}.product_catalog")
    return read_table(spark, f"{ns}.product_catalog")


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a managed table from the riders export and read it back."""
    ns = _scratch_namespace(spark, "create")
    create_table(riders_table(spark, data_dir), f"{ns}.riders")
    return read_table(spark, f"{ns}.riders")


def table_overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from riders, overwrite it with the product catalog, read it back."""
    ns = _scratch_namespace(spark, "overwrite")
    name = f"{ns}.reference_table"
    create_table(riders_table(spark, data_dir), name)
    overwrite_table(catalog_table(spark, data_dir), name)
    return read_table(spark, name)


def table_replace_as_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog query result twice under one name; the second run replaces."""
    ns = _scratch_namespace(spark, "replace")
    name = f"{ns}.product_catalog"
    for _ in range(2):
        replace_table(catalog_table(spark, data_dir), name)
    return read_table(spark, name)


def table_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the catalog as ``products_test``, promote it to ``products``, read it back."""
    ns = _scratch_namespace(spark, "rename")
    create_table(catalog_table(spark, data_dir), f"{ns}.products_test")
    rename_table(spark, f"{ns}.products_test", f"{ns}.products")
    return read_table(spark, f"{ns}.products")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the catalog as bronze ``products_test``, then run the products job."""
    bronze = _scratch_namespace(spark, "bronze")
    silver = _scratch_namespace(spark, "silver")
    create_table(catalog_table(spark, data_dir), f"{bronze}.products_test")
    return products.silver_products(spark, bronze, silver)


def exclude_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows without the legacy load stamp (and without missing stamps)."""
    return drop_stamped_rows(catalog_table(spark, data_dir), "modified_date", products.LEGACY_LOAD_STAMP)


# Column functions over every trip row


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three raw time texts with their parsed timestamps."""
    t = trips_table(spark, data_dir)
    return t.select(
        "request_time",
        "begin_trip_time",
        "dropoff_time",
        parse_time_text("request_time").alias("request_ts"),
        parse_time_text("begin_trip_time").alias("begin_ts"),
        parse_time_text("dropoff_time").alias("dropoff_ts"),
    )


def trip_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of year of each parsed request."""
    request = parse_time_text("request_time")
    return trips_table(spark, data_dir).select(
        "request_time",
        F.year(request).alias("year"),
        F.month(request).alias("month"),
        F.dayofyear(request).alias("day_of_year"),
    )


def weekday_pt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese weekday name of each parsed request."""
    request = parse_time_text("request_time")
    return trips_table(spark, data_dir).select("request_time", weekday_pt(request).alias("weekday"))


def wait_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed wait from request to trip start, in seconds and as minutes text."""
    seconds = elapsed_seconds(parse_time_text("request_time"), parse_time_text("begin_trip_time"))
    return trips_table(spark, data_dir).select(
        "request_time",
        "begin_trip_time",
        seconds.alias("wait_seconds"),
        minutes_text(seconds).alias("wait_text"),
    )


def distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in kilometres after 32-bit narrowing."""
    return trips_table(spark, data_dir).select("distance", miles_to_km("distance").alias("distance_km"))


def fare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rendered as the text of its 32-bit float."""
    return trips_table(spark, data_dir).select("fare_amount", float32_text("fare_amount").alias("fare_text"))


def recode_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical product label of every trip under its source's dictionary."""
    return trips_table(spark, data_dir).select(
        "source_id", "product_type", product_label("product_type", "source_id").alias("product_label")
    )


def recode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese status label of every trip."""
    return trips_table(spark, data_dir).select("status", status_label("status").alias("status_label"))


# Layer loads


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and silver, then read all silver sources back with their source id."""
    lake = layers.Lakehouse.scratch(spark, "silver")
    layers.load_bronze(trips_table(spark, data_dir), lake)
    layers.load_silver(lake, spark)
    return layers.silver_rows(lake, spark)


def silver_trips_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty-column cleaning stage: every sentinel fill, before the final projection."""
    return filled_trips(typed_trips(trips_table(spark, data_dir)))


def silver_trips_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and the typed silver tables (real types, no sentinels); read them back."""
    lake = layers.Lakehouse.scratch(spark, "typed")
    layers.load_bronze(trips_table(spark, data_dir), lake)
    layers.load_silver_typed(lake, spark)
    return layers.typed_rows(lake, spark)


def gold_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold and read the gold table back."""
    lake = layers.Lakehouse.scratch(spark, "gold")
    return layers.run_trip_load(trips_table(spark, data_dir), lake)


def trips_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip load (bronze, silver, gold) with replacing allowed; returns gold."""
    lake = layers.Lakehouse.scratch(spark, "trips")
    return layers.run_trip_load(trips_table(spark, data_dir), lake, mode="replace")


def reload_source(spark: SparkSession, data_dir: str, source: int = 4) -> DataFrame:
    """Load all sources, then a corrected export of one, with one row per trip; returns gold."""
    landed = trips_table(spark, data_dir)
    lake = layers.Lakehouse.scratch(spark, "reload")
    layers.run_trip_load(landed, lake)
    corrected = quality.dedup_trip_exports(landed.where(F.col("source_id") == source))
    return layers.run_trip_load(corrected, lake, mode="replace")


def storage_cleanup(spark: SparkSession, data_dir: str, source: int = 4) -> DataFrame:
    """Replace one source twice, delete the files no layer shows, and count what is left."""
    landed = trips_table(spark, data_dir)
    lake = layers.Lakehouse.scratch(spark, "cleanup")
    layers.run_trip_load(landed, lake)
    for _ in range(2):
        corrected = quality.dedup_trip_exports(landed.where(F.col("source_id") == source))
        layers.run_trip_load(corrected, lake, mode="replace")
    layers.clean_up(lake, spark)
    return layers.stored_rows(lake, spark)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the landed trips carry each export column the silver job needs."""
    embedded = read_parquet(spark, f"{data_dir}/trip_history.parquet")
    return column_presence(spark, embedded, EXPORT_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 20-row sample of gold, ordered by every column."""
    return ordered_preview(gold_trips_frame(spark, data_dir), 20)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and silver, then reconcile their row counts per source."""
    lake = layers.Lakehouse.scratch(spark, "counts")
    layers.load_bronze(trips_table(spark, data_dir), lake)
    layers.load_silver(lake, spark)
    return layers.layer_row_counts(lake, spark)


# Data quality


def unmapped_product_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_product_values(trips_table(spark, data_dir))


def unmapped_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_status_values(trips_table(spark, data_dir))


def currency_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.currency_spellings(trips_table(spark, data_dir))


def sentinel_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sentinel_counts_by_source(clean_trips(trips_table(spark, data_dir)))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_rows(trips_table(spark, data_dir))


def dedup_trip_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-landed trips, store the result as a bronze table, read it back."""
    ns = _scratch_namespace(spark, "bronze")
    create_table(quality.dedup_trip_exports(trips_table(spark, data_dir)), f"{ns}.trips_dedup")
    return read_table(spark, f"{ns}.trips_dedup")


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside trips that cannot be cleaned, store them as a table, read it back."""
    ns = _scratch_namespace(spark, "quarantine")
    create_table(quality.quarantine_bad_trips(trips_table(spark, data_dir)), f"{ns}.trips_quarantine")
    return read_table(spark, f"{ns}.trips_quarantine")


def orphan_trip_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_trip_riders(trips_table(spark, data_dir), riders_table(spark, data_dir))


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_trip_rows(trips_table(spark, data_dir))


def time_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.time_text_shapes(trips_table(spark, data_dir))


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_spellings(trips_table(spark, data_dir))


def approx_distinct_riders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_riders_by_city(trips_table(spark, data_dir))


def trips_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trips_by_rider_type(trips_table(spark, data_dir), riders_table(spark, data_dir))


def rider_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rider_trip_counts(trips_table(spark, data_dir), riders_table(spark, data_dir))


def fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.fare_corrections(trips_table(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.peak_concurrent_trips(trips_table(spark, data_dir))


def rider_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.rider_statements(trips_table(spark, data_dir))


def trips_against_price_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.trips_against_price_cards(trips_table(spark, data_dir), catalog_table(spark, data_dir))


def fare_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.fare_forecast(trips_table(spark, data_dir))


def rider_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.rider_top_places(trips_table(spark, data_dir))


def shareable_pickup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.shareable_pickup_map(trips_table(spark, data_dir))


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.pickup_zones(trips_table(spark, data_dir))


def trip_star_schema(spark: SparkSession, data_dir: str, later: str = "2021-01-01 00:00:00") -> DataFrame:
    """Build the star schema from the exports before ``later``, add the others, and join it."""
    ns, trips = _scratch_namespace(spark, "star"), trips_table(spark, data_dir)
    for since in (F.col("exported_at") < ntz_literal(later), F.col("exported_at") >= ntz_literal(later)):
        star.add_exports(spark, ns, trips.where(since), riders_table(spark, data_dir))
    return star.trips_with_dimensions(spark, ns)


def silver_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed rider profiles into the silver rider table and read it back."""
    ns = _scratch_namespace(spark, "silver")
    create_table(accounts.clean_riders(riders_table(spark, data_dir)), f"{ns}.riders")
    return read_table(spark, f"{ns}.riders")


# Gold reports


def monthly_trips_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trips_by_product(gold_trips_frame(spark, data_dir))


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_spend(gold_trips_frame(spark, data_dir))


def wait_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wait_by_city(gold_trips_frame(spark, data_dir))


def weekday_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_trip_counts(gold_trips_frame(spark, data_dir))


def status_share_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_share_by_product(gold_trips_frame(spark, data_dir))


def distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_by_year(gold_trips_frame(spark, data_dir))


def request_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_hour_profile(gold_trips_frame(spark, data_dir))


def busiest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_days_top10(gold_trips_frame(spark, data_dir))


def top_products_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_spend(gold_trips_frame(spark, data_dir))


def fare_per_km_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_per_km_by_product(gold_trips_frame(spark, data_dir))


def approx_wait_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_wait_quantiles_by_product(gold_trips_frame(spark, data_dir))


def approx_fare_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_fare_quantiles_by_city(gold_trips_frame(spark, data_dir))


# Streaming loads: the landed trip export read as a stream, run until caught up


def _landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern that only the export's own name meets: streams read a folder, and this
    # reads the export whether it is one file or a folder of part files.
    return streams.read_landing_stream(spark, f"{data_dir}/trip_history.parque[t]", file_glob=None)


def stream_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = layers.Lakehouse.scratch(spark, "stream")
    checkpoint = f"{run_dir(spark, 'checkpoint')}/bronze"
    streams.stream_bronze(_landing_stream(spark, data_dir), lake, checkpoint).awaitTermination()
    return layers.bronze_rows(lake, spark)


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = layers.Lakehouse.scratch(spark, "stream")
    checkpoint = f"{run_dir(spark, 'checkpoint')}/silver"
    streams.stream_silver(_landing_stream(spark, data_dir), lake, checkpoint).awaitTermination()
    return layers.silver_rows(lake, spark)


def stream_gold_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = layers.Lakehouse.scratch(spark, "stream")
    checkpoint = f"{run_dir(spark, 'checkpoint')}/gold"
    streams.stream_gold(_landing_stream(spark, data_dir), lake, checkpoint).awaitTermination()
    return read_table(spark, lake.gold_table)


def stream_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ns = _scratch_namespace(spark, "stream")
    table = f"{ns}.monthly_trip_counts"
    checkpoint = f"{run_dir(spark, 'checkpoint')}/monthly"
    streams.stream_monthly_counts(_landing_stream(spark, data_dir), table, checkpoint).awaitTermination()
    return read_table(spark, table)
