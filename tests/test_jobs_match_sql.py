"""Every job with an exact answer matches its hand-written DuckDB reference SQL.

Runs over the small landed tables and over the odd copy (nulls, repeated rows,
repeated keys, junk time text).
"""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir, duck

from ridelake import jobs
from ridelake.plans import reference_sql as sql

CASES = [
    (jobs.bronze_trips, sql.BRONZE_TRIPS_SQL),
    (jobs.bronze_riders, sql.RIDERS_SQL),
    (jobs.parquet_scan, sql.RIDERS_SQL),
    (jobs.table_scan, sql.PRODUCT_CATALOG_SQL),
    (jobs.table_create, sql.RIDERS_SQL),
    (jobs.table_overwrite_schema, sql.PRODUCT_CATALOG_SQL),
    (jobs.table_replace_as_select, sql.PRODUCT_CATALOG_SQL),
    (jobs.table_rename, sql.PRODUCT_CATALOG_SQL),
    (jobs.parse_trip_times, sql.PARSE_TRIP_TIMES_SQL),
    (jobs.trip_calendar_fields, sql.TRIP_CALENDAR_FIELDS_SQL),
    (jobs.weekday_pt_names, sql.WEEKDAY_PT_NAMES_SQL),
    (jobs.wait_minutes, sql.WAIT_MINUTES_SQL),
    (jobs.distance_km, sql.DISTANCE_KM_SQL),
    (jobs.fare_text, sql.FARE_TEXT_SQL),
    (jobs.recode_product, sql.RECODE_PRODUCT_SQL),
    (jobs.recode_status, sql.RECODE_STATUS_SQL),
    (jobs.exclude_timestamp, sql.EXCLUDE_TIMESTAMP_SQL),
    (jobs.silver_trips, sql.SILVER_TRIPS_SQL),
    (jobs.silver_trips_typed, sql.SILVER_TRIPS_TYPED_SQL),
    (jobs.silver_trips_wide, sql.SILVER_TRIPS_WIDE_SQL),
    (jobs.gold_trips, sql.GOLD_TRIPS_SQL),
    (jobs.silver_products, sql.EXCLUDE_TIMESTAMP_SQL),
    (jobs.trips_end_to_end, sql.GOLD_TRIPS_SQL),
    (jobs.required_columns_check, sql.REQUIRED_COLUMNS_CHECK_SQL),
    (jobs.preview_rows, sql.PREVIEW_ROWS_SQL),
    (jobs.layer_row_counts, sql.LAYER_ROW_COUNTS_SQL),
    (jobs.unmapped_product_values, sql.UNMAPPED_PRODUCT_VALUES_SQL),
    (jobs.unmapped_status_values, sql.UNMAPPED_STATUS_VALUES_SQL),
    (jobs.currency_spellings, sql.CURRENCY_SPELLINGS_SQL),
    (jobs.sentinel_counts_by_source, sql.SENTINEL_COUNTS_BY_SOURCE_SQL),
    (jobs.duplicate_trip_rows, sql.DUPLICATE_TRIP_ROWS_SQL),
    (jobs.dedup_trip_exports, sql.DEDUP_TRIP_EXPORTS_SQL),
    (jobs.quarantine_bad_trips, sql.QUARANTINE_BAD_TRIPS_SQL),
    (jobs.orphan_trip_riders, sql.ORPHAN_TRIP_RIDERS_SQL),
    (jobs.late_trip_rows, sql.LATE_TRIP_ROWS_SQL),
    (jobs.time_text_shapes, sql.TIME_TEXT_SHAPES_SQL),
    (jobs.city_spellings, sql.CITY_SPELLINGS_SQL),
    (jobs.trips_by_rider_type, sql.TRIPS_BY_RIDER_TYPE_SQL),
    (jobs.rider_trip_counts, sql.RIDER_TRIP_COUNTS_SQL),
    (jobs.monthly_trips_by_product, sql.MONTHLY_TRIPS_BY_PRODUCT_SQL),
    (jobs.monthly_spend, sql.MONTHLY_SPEND_SQL),
    (jobs.wait_by_city, sql.WAIT_BY_CITY_SQL),
    (jobs.weekday_trip_counts, sql.WEEKDAY_TRIP_COUNTS_SQL),
    (jobs.status_share_by_product, sql.STATUS_SHARE_BY_PRODUCT_SQL),
    (jobs.distance_by_year, sql.DISTANCE_BY_YEAR_SQL),
    (jobs.request_hour_profile, sql.REQUEST_HOUR_PROFILE_SQL),
    (jobs.busiest_days_top10, sql.BUSIEST_DAYS_TOP10_SQL),
    (jobs.top_products_by_spend, sql.TOP_PRODUCTS_BY_SPEND_SQL),
    (jobs.fare_per_km_by_product, sql.FARE_PER_KM_BY_PRODUCT_SQL),
    (jobs.stream_bronze_trips, sql.BRONZE_TRIPS_SQL),
    (jobs.stream_silver_trips, sql.SILVER_TRIPS_SQL),
    (jobs.stream_gold_trips, sql.GOLD_TRIPS_SQL),
    (jobs.stream_monthly_trip_counts, sql.STREAM_MONTHLY_TRIP_COUNTS_SQL),
    (jobs.reload_source, sql.RELOADED_GOLD_SQL),
    (jobs.storage_cleanup, sql.STORAGE_CLEANUP_SQL),
    (jobs.fare_corrections, sql.FARE_CORRECTIONS_SQL),
    (jobs.peak_concurrent_trips, sql.PEAK_CONCURRENT_TRIPS_SQL),
    (jobs.silver_riders, sql.CLEAN_RIDERS_SQL),
    (jobs.rider_statements, sql.RIDER_STATEMENTS_SQL),
    (jobs.trips_against_price_cards, sql.TRIPS_AGAINST_PRICE_CARDS_SQL),
    (jobs.rider_top_places, sql.RIDER_TOP_PLACES_SQL),
    (jobs.shareable_pickup_map, sql.SHAREABLE_PICKUP_MAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, reference", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, job, reference, folder):
    where = data_dir(folder)
    assert_same_rows(job(spark, where), duck(reference, where))


SETTING_SENSITIVE = [
    (jobs.gold_trips, sql.GOLD_TRIPS_SQL),
    (jobs.parse_trip_times, sql.PARSE_TRIP_TIMES_SQL),
    (jobs.wait_minutes, sql.WAIT_MINUTES_SQL),
    (jobs.weekday_pt_names, sql.WEEKDAY_PT_NAMES_SQL),
    (jobs.exclude_timestamp, sql.EXCLUDE_TIMESTAMP_SQL),
    (jobs.late_trip_rows, sql.LATE_TRIP_ROWS_SQL),
    (jobs.rider_trip_counts, sql.RIDER_TRIP_COUNTS_SQL),
    (jobs.monthly_spend, sql.MONTHLY_SPEND_SQL),
    (jobs.stream_monthly_trip_counts, sql.STREAM_MONTHLY_TRIP_COUNTS_SQL),
]


@pytest.fixture
def ansi_off_in_sao_paulo(spark):
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


@pytest.mark.parametrize("job, reference", SETTING_SENSITIVE, ids=[j.__name__ for j, _ in SETTING_SENSITIVE])
def test_results_do_not_depend_on_session_settings(spark, ansi_off_in_sao_paulo, job, reference):
    where = data_dir("odd")
    assert_same_rows(job(spark, where), duck(reference, where))
