"""Golden rows for the trip cleaning rules, under both ANSI settings and two time zones.

The input rows are made up for the test; each one exercises a cleaning rule
(day of year, dropped zone suffix, sentinels versus real -1 values, per-source
dictionaries, unknown spellings, impossible dates).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.functions.times import parse_time_text
from ridelake.plans.trips import LANDING_SCHEMA, SILVER_COLUMNS, clean_trips, filled_trips, typed_trips

SP = "São Paulo"

# source, product_type, status, request_time, begin_trip_time, distance, fare_amount
GOLDEN_INPUT = [
    (1, "uberX", "completed", "2023-01-01 10:00:00 +0000 UTC", "2023-01-01 10:05:30 +0000 UTC", 2.3, 12.3),
    (1, "Comfort Planet", "fare_split", "2024-12-31 23:58:00.999", "2025-01-01 00:02:20.001", 10.0, 12.0),
    (1, "null", "rider_canceled", "2023-03-06 08:00:00", "1970-01-01 00:00:00", 0.0, None),
    (1, None, "unfulfilled", None, None, None, None),
    (2, "uberX", "completed", "2023-01-01 10:00:00 +0000 UTC", "2023-01-01 10:05:30 +0000 UTC", 2.3, 12.3),
    (3, "UBERX", "COMPLETED", "not a date", "2023-03-06 08:00:00", 1.0, 0.0),
    (3, "UberFlash", "completed", "2023-03-06 08:00:00", "2023-02-30 10:00:00", 1.0, 5.0),
    (4, "UberAcordo", "driver_canceled", "2023-03-08 00:00:00", "2023-03-08 16:40:00", 1.0, -1.0),
    (5, "UberAcordo", "completed", "2023-03-09 12:01:00", "2023-03-09 12:00:00", 1.0, 5.0),
    (5, "BlackBAG", "completed", "2023-03-10 09:00:00", "2023-03-10 09:00:00", 1.0, 5.0),
    (5, "UberFlash", "completed", "2023-03-11 09:00:00 -0300 BRT", "2023-03-11 09:00:01 +0000 UTC", 1.0, 5.0),
]

# Cidade, TipoProduto, StatusCorrida, DataSolicitacao, TempoDeEsperaViagem, ValorPago,
# DiaViagem, MesVaigem, AnoViagem, DiaDaSemana, DistanciaPercorridaEmKM
GOLDEN_OUTPUT = [
    (SP, "Uber X", "Concluida", "2023-01-01 10:00:00", "5.50", "12.3", 1, 1, 2023, "Domingo", 3.7014819232606886),
    (SP, "Uber Comfort", "Corrida Dividida", "2024-12-31 23:58:00", "4.33", "12.0", 366, 12, 2024, "Terça", 16.0934),
    (SP, "Não informado", "Cancelada", "2023-03-06 08:00:00", "-27,968,160.00", "-1", 65, 3, 2023, "Segunda", 0.0),
    (SP, None, "Descartada", "9999-12-31 00:00:00", "-1", "-1", None, None, None, None, None),
    (SP, "Uber X", "Concluida", "2023-01-01 10:00:00", "5.50", "12.3", 1, 1, 2023, "Domingo", 3.7014819232606886),
    (SP, None, None, "9999-12-31 00:00:00", "-1", "0.0", None, None, None, None, 1.60934),
    (SP, None, "Concluida", "2023-03-06 08:00:00", "-1", "5.0", 65, 3, 2023, "Segunda", 1.60934),
    (SP, "Uber Acordo", "Motorista Cancelou", "2023-03-08 00:00:00", "1,000.00", "-1.0", 67, 3, 2023, "Quarta", 1.60934),
    (SP, None, "Concluida", "2023-03-09 12:01:00", "-1.00", "5.0", 68, 3, 2023, "Quinta", 1.60934),
    (SP, "Uber Black BAG", "Concluida", "2023-03-10 09:00:00", "0.00", "5.0", 69, 3, 2023, "Sexta", 1.60934),
    (SP, "Uber Flash", "Concluida", "2023-03-11 09:00:00", "0.02", "5.0", 70, 3, 2023, "Sabado", 1.60934),
]


def golden_frame(spark):
    """Landing rows for the golden inputs, numbered in input order."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_SCHEMA.fields)
    rows = []
    for i, (src, product, status, req, begin, dist, fare) in enumerate(GOLDEN_INPUT):
        export = (SP, product, status, req, begin, None, None, None, None, None, None, None, dist, fare, None)
        rows.append((100 + src, src, None, *export, i))
    return spark.createDataFrame(rows, f"{ddl}, row_no int")


@pytest.fixture(params=[("true", "UTC"), ("false", "UTC"), ("true", "America/Sao_Paulo"), ("false", "America/Sao_Paulo")])
def session_settings(spark, request):
    ansi, zone = request.param
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def test_golden_rows(spark, session_settings):
    silver = clean_trips(golden_frame(spark).orderBy("row_no").drop("row_no"), keep_source=False)
    assert silver.columns == SILVER_COLUMNS
    got = [tuple(r) for r in silver.collect()]
    assert got == GOLDEN_OUTPUT


def test_types_of_silver_record(spark):
    silver = clean_trips(golden_frame(spark))
    types = dict(silver.dtypes)
    assert types["source_id"] == "int"
    for c in ("Cidade", "TipoProduto", "StatusCorrida", "DataSolicitacao", "TempoDeEsperaViagem", "ValorPago", "DiaDaSemana"):
        assert types[c] == "string"
    for c in ("DiaViagem", "MesVaigem", "AnoViagem"):
        assert types[c] == "int"
    assert types["DistanciaPercorridaEmKM"] == "double"


def test_twenty_column_stage_fills_dropped_columns(spark, session_settings):
    wide = filled_trips(typed_trips(golden_frame(spark).where("row_no = 3")))
    row = wide.first().asDict()
    assert row["DataInicioViagem"] == "9999-12-31 00:00:00"
    assert row["DataFimViagem"] == "9999-12-31 00:00:00"
    for c in ("LatitudeInicioViagem", "LongitudeInicioViagem", "LatitudeDestinoViagem", "LongitudeDestinoViagem"):
        assert row[c] == "-1"
    assert row["EnderecoInicioViagem"] == "Endereço não Informado"
    assert row["EnderecoDestinoViagem"] == "Endereço não Informado"
    assert row["Tipo Produto"] == "Brazilian Real"
    assert len(wide.columns) == 21


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-01 10:00:00 +0000 UTC", "2023-01-01 10:00:00"),
        ("2023-03-11T09:00:00Z", "2023-03-11 09:00:00"),
        ("2024-12-31 23:58:00.999 +0000 UTC", "2024-12-31 23:58:00"),
        ("2023-03-11 09:00:00 -0300 -03", "2023-03-11 09:00:00"),
        ("1970-01-01 00:00:00 +0000 UTC", "1970-01-01 00:00:00"),
        ("2018-11-04 00:30:00", "2018-11-04 00:30:00"),
        ("2023-02-30 10:00:00", None),
        ("2023-01-01 24:00:00", None),
        ("31/12/2023 10:00:00", None),
        ("2023", None),
        ("2023-03-11", None),
        ("2023-1-01 10:00:00 +0000", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_time_text(spark, session_settings, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_time_text("t").cast("string").alias("p")).first()["p"]
    assert got == expected
    assert dict(df.select(parse_time_text("t").alias("p")).dtypes)["p"] == "timestamp_ntz"


def test_wait_text_formats(spark):
    from ridelake.functions.times import minutes_text

    df = spark.createDataFrame([(330,), (60000,), (-60,), (1,), (0,), (None,)], "s bigint")
    got = [r[0] for r in df.select(minutes_text(F.col("s"))).collect()]
    assert got == ["5.50", "1,000.00", "-1.00", "0.02", "0.00", None]


def test_fare_text_uses_float_shortest_form(spark):
    from ridelake.functions.numbers import float32_text

    df = spark.createDataFrame([(12.0,), (12.3,), (-5.5,), (0.0,), (1e7,), (None,)], "f double")
    got = [r[0] for r in df.select(float32_text(F.col("f"))).collect()]
    assert got == ["12.0", "12.3", "-5.5", "0.0", "1.0E7", None]
