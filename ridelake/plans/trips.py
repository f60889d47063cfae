"""The trip-history cleaning spec.

A raw export row has fifteen columns (plus landing metadata).  Cleaning is purely
row-local, so every stage is a projection that Spark fuses into one whole-stage
codegen span: no shuffle, no Python.  Stages:

1. :func:`rename_export` gives the export columns their silver names.
2. :func:`parse_and_derive` parses text times, narrows numbers and derives the
   calendar fields, the wait and the kilometres.
3. :func:`recode_labels` recodes product (with the row's own source dictionary)
   and status.  Values keep real types up to here (:func:`typed_trips`).
4. :func:`filled_trips` renders the typed values as the stored text and puts
   sentinels in place of missing values (the twenty-column stage).
5. :func:`silver_record` keeps the eleven silver columns in their fixed order.

Derived calendar fields are computed from the parsed request before the fills,
so a missing request reads ``9999-12-31 00:00:00`` but has NULL calendar fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ridelake.functions.labels import recode_product, recode_status
from ridelake.functions.numbers import float32_text, miles_to_km, to_float32
from ridelake.functions.times import (
    elapsed_seconds,
    minutes_text,
    ntz_literal,
    parse_time_text,
    timestamp_text,
    weekday_pt,
)
from ridelake.operators.columns import derive_columns, rename_columns, require_columns, select_columns
from ridelake.sources.files import read_csv_declared, read_csv_inferred, read_csv_layouts, source_number

# Landing sources of trip exports; source n lands as its own export file.
SOURCES: tuple[int, ...] = (1, 2, 3, 4, 5)

# The fifteen columns of a rider's trip export, in export order, with their types.
EXPORT_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("product_type", StringType()),
        StructField("status", StringType()),
        StructField("request_time", StringType()),
        StructField("begin_trip_time", StringType()),
        StructField("begintrip_lat", DoubleType()),
        StructField("begintrip_lng", DoubleType()),
        StructField("begintrip_address", StringType()),
        StructField("dropoff_time", StringType()),
        StructField("dropoff_lat", DoubleType()),
        StructField("dropoff_lng", DoubleType()),
        StructField("dropoff_address", StringType()),
        StructField("distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("fare_currency", StringType()),
    ]
)
EXPORT_COLUMNS: list[str] = [f.name for f in EXPORT_SCHEMA.fields]

# Landing metadata kept next to the export columns in bronze.
LANDING_SCHEMA = StructType(
    [
        StructField("rider_id", LongType()),
        StructField("source_id", IntegerType()),
        StructField("exported_at", TimestampNTZType()),
        *EXPORT_SCHEMA.fields,
    ]
)
LANDING_COLUMNS: list[str] = [f.name for f in LANDING_SCHEMA.fields]

# Silver names of the export columns (the currency column is named "Tipo Produto").
SILVER_NAMES: dict[str, str] = {
    "city": "Cidade",
    "product_type": "TipoProduto",
    "status": "StatusCorrida",
    "request_time": "DataSolicitacao",
    "begin_trip_time": "DataInicioViagem",
    "begintrip_lat": "LatitudeInicioViagem",
    "begintrip_lng": "LongitudeInicioViagem",
    "begintrip_address": "EnderecoInicioViagem",
    "dropoff_time": "DataFimViagem",
    "dropoff_lat": "LatitudeDestinoViagem",
    "dropoff_lng": "LongitudeDestinoViagem",
    "dropoff_address": "EnderecoDestinoViagem",
    "distance": "DistanciaPercorridaEmMilhas",
    "fare_amount": "ValorPago",
    "fare_currency": "Tipo Produto",
}

# The eleven silver / gold columns, in stored order.
SILVER_COLUMNS: list[str] = [
    "Cidade",
    "TipoProduto",
    "StatusCorrida",
    "DataSolicitacao",
    "TempoDeEsperaViagem",
    "ValorPago",
    "DiaViagem",
    "MesVaigem",
    "AnoViagem",
    "DiaDaSemana",
    "DistanciaPercorridaEmKM",
]

# The twenty columns of the filled stage, in order (nine of them are not kept by silver).
WIDE_COLUMNS: list[str] = [
    "Cidade",
    "TipoProduto",
    "StatusCorrida",
    "DataSolicitacao",
    "DataInicioViagem",
    "LatitudeInicioViagem",
    "LongitudeInicioViagem",
    "EnderecoInicioViagem",
    "DataFimViagem",
    "LatitudeDestinoViagem",
    "LongitudeDestinoViagem",
    "EnderecoDestinoViagem",
    "ValorPago",
    "Tipo Produto",
    "AnoViagem",
    "MesVaigem",
    "DiaViagem",
    "TempoDeEsperaViagem",
    "DiaDaSemana",
    "DistanciaPercorridaEmKM",
]

# Columns of the typed silver record (real types, no sentinels), led by the source.
TYPED_COLUMNS: list[str] = [
    "source_id",
    "Cidade",
    "TipoProduto",
    "StatusCorrida",
    "request_ts",
    "wait_minutes",
    "fare",
    "DiaViagem",
    "MesVaigem",
    "AnoViagem",
    "DiaDaSemana",
    "DistanciaPercorridaEmKM",
]

# Whose trip a row is and where it landed.
OWNER_COLUMNS: tuple[str, ...] = ("rider_id", "source_id")

# Missing-value sentinels written by the fill stage.
MISSING_TIME = "9999-12-31 00:00:00"
MISSING_NUMBER = "-1"
MISSING_ADDRESS = "Endereço não Informado"
MISSING_CURRENCY = "Brazilian Real"


def read_landed_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read landed Parquet trip exports against the declared eighteen-column schema.

    The embedded schema (one file footer) is checked first, so a file set that
    lacks a column or stores it with another type fails with an error naming it,
    instead of reading the column as NULLs.
    """
    paths = [path] if isinstance(path, str) else list(path)
    embedded = spark.read.parquet(*paths)
    require_columns(embedded, LANDING_COLUMNS, "landed trip export")
    types = dict(embedded.dtypes)
    wrong = [
        f"{f.name} ({types[f.name]}, declared {f.dataType.simpleString()})"
        for f in LANDING_SCHEMA.fields
        if types[f.name] != f.dataType.simpleString()
    ]
    if wrong:
        raise TypeError(f"landed trip export has columns of another type: {', '.join(wrong)}")
    return spark.read.schema(LANDING_SCHEMA).parquet(*paths)


def landed_csv_trips(
    spark: SparkSession,
    path: str | list[str],
    source_pattern: str = r"trips_data_user([0-9]+)\.csv",
    rider_pattern: str | None = None,
    infer_types: bool = False,
    any_layout: bool = False,
) -> DataFrame:
    """Landing rows from per-source CSV exports, ready for the bronze load.

    CSV exports carry only the fifteen export columns, so the landing metadata
    comes from each row's file: ``source_id`` from ``source_pattern`` (first
    group), ``exported_at`` from the file's modification time (as UTC wall
    clock, independent of the session zone) and ``rider_id`` from
    ``rider_pattern`` when given, else NULL.  Headers are validated against the
    declared export schema; ``infer_types`` instead infers types from the values,
    at the cost of a full extra pass.  ``any_layout`` takes files whose headers name the
    export columns in another order, among others, or that a spreadsheet wrote.
    """
    file, modified = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    if any_layout:
        df = read_csv_layouts(spark, path, EXPORT_SCHEMA)
        file, modified = F.col("file.file_path"), F.col("file.file_modification_time")
    elif infer_types:
        df = read_csv_inferred(spark, path)
        require_columns(df, EXPORT_COLUMNS, "landed CSV export")
    else:
        df = read_csv_declared(spark, path, EXPORT_SCHEMA)
    exported_at = F.timestamp_add("MICROSECOND", F.unix_micros(modified), ntz_literal("1970-01-01 00:00:00"))
    rider = F.regexp_extract(file, rider_pattern, 1).try_cast("long") if rider_pattern else F.lit(None).cast("long")
    return df.select(
        rider.alias("rider_id"),
        source_number(source_pattern, file).alias("source_id"),
        exported_at.alias("exported_at"),
        *[F.col(c) for c in EXPORT_COLUMNS],
    )


def rename_export(raw: DataFrame) -> DataFrame:
    """Stage 1: the fifteen export columns under their silver names (one projection).

    Needs ``source_id`` and the fifteen export columns; a missing column is an
    error that names it, instead of a silently skipped rename.
    """
    require_columns(raw, ["source_id", *EXPORT_COLUMNS], "trip export")
    return rename_columns(raw, SILVER_NAMES)


def parse_and_derive(renamed: DataFrame) -> DataFrame:
    """Stage 2: parse times, narrow numbers, derive calendar fields, wait and kilometres.

    Calendar fields come from the parsed request before any fill, so a missing
    request leaves them NULL.
    """
    request = parse_time_text("DataSolicitacao")
    begin = parse_time_text("DataInicioViagem")
    parsed = derive_columns(
        renamed,
        {
            "DataSolicitacao": request,
            "DataInicioViagem": begin,
            "DataFimViagem": parse_time_text("DataFimViagem"),
            "ValorPago": to_float32("ValorPago"),
        },
    )
    derived = derive_columns(
        parsed,
        {
            "AnoViagem": F.year("DataSolicitacao"),
            "MesVaigem": F.month("DataSolicitacao"),
            "DiaViagem": F.dayofyear("DataSolicitacao"),
            "wait_seconds": elapsed_seconds("DataSolicitacao", "DataInicioViagem"),
            "DiaDaSemana": weekday_pt("DataSolicitacao"),
            "DistanciaPercorridaEmKM": miles_to_km("DistanciaPercorridaEmMilhas"),
        },
    )
    return derived.drop("DistanciaPercorridaEmMilhas")


def recode_labels(derived: DataFrame) -> DataFrame:
    """Stage 3: product labels by the row's own source dictionary, status labels."""
    return derive_columns(
        derived,
        {
            "TipoProduto": recode_product("TipoProduto", "source_id"),
            "StatusCorrida": recode_status("StatusCorrida"),
        },
    )


def typed_trips(raw: DataFrame) -> DataFrame:
    """Stages 1-3: raw export rows -> cleaned values with real types, one row per input row."""
    return recode_labels(parse_and_derive(rename_export(raw)))


def _fill(c, sentinel: str):
    return F.coalesce(c.cast("string"), F.lit(sentinel))


def filled_trips(typed: DataFrame, lead: tuple[str, ...] = ("source_id",)) -> DataFrame:
    """Stage 4: render typed values as stored text with sentinels (the twenty-column stage).

    ``lead`` are the columns that stand before the twenty.

    Columns not kept by silver are dropped again by Catalyst's column pruning
    when only the silver record is written.
    """
    filled = derive_columns(
        typed,
        {
            "DataSolicitacao": _fill(timestamp_text("DataSolicitacao"), MISSING_TIME),
            "DataInicioViagem": _fill(timestamp_text("DataInicioViagem"), MISSING_TIME),
            "DataFimViagem": _fill(timestamp_text("DataFimViagem"), MISSING_TIME),
            "LatitudeInicioViagem": _fill(F.col("LatitudeInicioViagem"), MISSING_NUMBER),
            "LongitudeInicioViagem": _fill(F.col("LongitudeInicioViagem"), MISSING_NUMBER),
            "LatitudeDestinoViagem": _fill(F.col("LatitudeDestinoViagem"), MISSING_NUMBER),
            "LongitudeDestinoViagem": _fill(F.col("LongitudeDestinoViagem"), MISSING_NUMBER),
            "EnderecoInicioViagem": _fill(F.col("EnderecoInicioViagem"), MISSING_ADDRESS),
            "EnderecoDestinoViagem": _fill(F.col("EnderecoDestinoViagem"), MISSING_ADDRESS),
            "Tipo Produto": _fill(F.col("`Tipo Produto`"), MISSING_CURRENCY),
            "ValorPago": _fill(float32_text("ValorPago"), MISSING_NUMBER),
            "TempoDeEsperaViagem": _fill(minutes_text("wait_seconds"), MISSING_NUMBER),
        },
    )
    return select_columns(filled, [*lead, *WIDE_COLUMNS])


def silver_record(filled: DataFrame, keep_source: bool = True) -> DataFrame:
    """The eleven silver columns in stored order, optionally led by ``source_id``."""
    lead = ["source_id"] if keep_source else []
    return filled.select(*lead, *[F.col(f"`{c}`") for c in SILVER_COLUMNS])


def clean_trips(raw: DataFrame, keep_source: bool = True) -> DataFrame:
    """Raw export rows -> silver rows (one per input row, repeats kept)."""
    return silver_record(filled_trips(typed_trips(raw)), keep_source)


def owned_trips(raw: DataFrame) -> DataFrame:
    """Silver rows led by rider and source, as the layers store them.

    Readers don't see the rider; it is there so that a rider's rows can be found again.
    """
    filled = filled_trips(typed_trips(raw), OWNER_COLUMNS)
    return filled.select(*OWNER_COLUMNS, *[F.col(f"`{c}`") for c in SILVER_COLUMNS])


def typed_record(raw: DataFrame, lead: tuple[str, ...] = ("source_id",)) -> DataFrame:
    """Raw export rows -> typed silver values, no text formatting or sentinel fills."""
    typed = typed_trips(raw)
    return typed.select(
        *lead,
        "Cidade",
        "TipoProduto",
        "StatusCorrida",
        F.col("DataSolicitacao").alias("request_ts"),
        (F.col("wait_seconds") / F.lit(60)).alias("wait_minutes"),
        F.col("ValorPago").alias("fare"),
        "DiaViagem",
        "MesVaigem",
        "AnoViagem",
        "DiaDaSemana",
        "DistanciaPercorridaEmKM",
    )


def gold_record(silver: DataFrame) -> DataFrame:
    """Gold rows from silver rows: the eleven columns, no source or trip id."""
    return silver.select(*[F.col(f"`{c}`") for c in SILVER_COLUMNS])
