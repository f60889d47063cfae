"""Property tests: cleaning keeps every row, fills leave no NULLs, parsing matches a plain reading."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelake.functions.labels import PRODUCT_LABELS, SOURCE_PRODUCT_LABELS, STATUS_LABELS
from ridelake.functions.times import parse_time_text
from ridelake.plans.trips import LANDING_SCHEMA, MISSING_TIME, clean_trips, filled_trips, typed_trips

LAYOUT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")


def plain_reading(text):
    """The parsing rule written out in Python: 19-character prefix, exact layout, real date."""
    if text is None:
        return None
    head = text[:19]
    if not LAYOUT.fullmatch(head):
        return None
    try:
        return dt.datetime.strptime(head.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


time_texts = st.one_of(
    st.none(),
    st.text(max_size=30),
    st.builds(
        lambda y, mo, d, sep, h, mi, s, tail: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{tail}",
        st.integers(1900, 2100).map(str),
        two(0, 13),
        two(0, 32),
        st.sampled_from([" ", "T", "/"]),
        two(0, 25),
        two(0, 61),
        two(0, 61),
        st.sampled_from(["", " +0000 UTC", ".123 +0000 UTC", " -0300 -03", "Z", ".5"]),
    ),
)

SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(time_texts, min_size=1, max_size=40))
def test_parse_matches_plain_reading(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_time_text("t").alias("p")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == plain_reading(t), t


products = st.one_of(
    st.none(),
    st.sampled_from(sorted(PRODUCT_LABELS) + [k for extra in SOURCE_PRODUCT_LABELS.values() for k in extra]),
    st.text(max_size=12),
)
statuses = st.one_of(st.none(), st.sampled_from(sorted(STATUS_LABELS)), st.text(max_size=10))
numbers = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64, min_value=-1e9, max_value=1e9))

rows = st.lists(
    st.tuples(st.integers(1, 5), products, statuses, time_texts, time_texts, numbers, numbers),
    min_size=1,
    max_size=30,
)


def frame(spark, generated):
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_SCHEMA.fields)
    data = [
        (7, src, None, "Cidade X", prod, status, req, begin, None, None, None, None, None, None, None, dist, fare, None)
        for src, prod, status, req, begin, dist, fare in generated
    ]
    return spark.createDataFrame(data, ddl)


ALL_LABELS = set(PRODUCT_LABELS.values()) | {v for extra in SOURCE_PRODUCT_LABELS.values() for v in extra.values()}


@SLOW
@given(rows)
def test_silver_keeps_rows_fills_and_labels(spark, generated):
    raw = frame(spark, generated)
    silver = clean_trips(raw).collect()
    assert len(silver) == len(generated)
    for r in silver:
        assert r["DataSolicitacao"] is not None and r["TempoDeEsperaViagem"] is not None and r["ValorPago"] is not None
        assert r["TipoProduto"] is None or r["TipoProduto"] in ALL_LABELS
        assert r["StatusCorrida"] is None or r["StatusCorrida"] in set(STATUS_LABELS.values())
        if r["DataSolicitacao"] == MISSING_TIME:
            assert r["AnoViagem"] is None and r["DiaDaSemana"] is None


@SLOW
@given(rows)
def test_wide_stage_has_no_nulls_in_filled_columns(spark, generated):
    wide = filled_trips(typed_trips(frame(spark, generated))).collect()
    filled = [
        "DataSolicitacao", "DataInicioViagem", "DataFimViagem", "LatitudeInicioViagem", "LongitudeInicioViagem",
        "EnderecoInicioViagem", "LatitudeDestinoViagem", "LongitudeDestinoViagem", "EnderecoDestinoViagem",
        "ValorPago", "Tipo Produto", "TempoDeEsperaViagem",
    ]
    for r in wide:
        assert all(r[c] is not None for c in filled)


LATIN = "abcdefghijklmnopqrstuvwxyzáàâãäçéèêëíìîïñóòôõöúùûü"
spellings = st.text(alphabet=st.sampled_from(list(LATIN) + [" "]), min_size=1, max_size=20)


@SLOW
@given(st.lists(spellings, min_size=1, max_size=30))
def test_city_key_ignores_case_accents_form_and_outer_spaces(spark, names):
    import unicodedata

    from ridelake.functions.text import spelling_key

    variants = []
    for i, name in enumerate(names):
        for form in (name, name.upper(), unicodedata.normalize("NFD", name), f"  {name} "):
            variants.append((i, form))
    df = spark.createDataFrame(variants, "i int, city string")
    keys = {}
    for r in df.select("i", spelling_key("city").alias("k")).collect():
        keys.setdefault(r["i"], set()).add(r["k"])
    for i, found in keys.items():
        assert len(found) == 1, (names[i], found)
        key = found.pop()
        assert key == key.strip() and "  " not in key and key == key.lower()


dedup_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from([1, 2, None]),
        st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 2.5, 7.0])),
    ),
    min_size=1,
    max_size=40,
)


@SLOW
@given(dedup_rows)
def test_keep_latest_matches_brute_force(spark, rows):
    from ridelake.operators.rows import keep_latest

    df = spark.createDataFrame(rows, "k1 string, k2 int, at int, fare double")
    got = [tuple(r) for r in keep_latest(df, ["k1", "k2"], ["at", "fare"]).collect()]
    best = {}
    for k1, k2, at, fare in rows:
        rank = (at, fare is not None, fare if fare is not None else 0.0)
        if (k1, k2) not in best or rank > best[(k1, k2)][0]:
            best[(k1, k2)] = (rank, (k1, k2, at, fare))
    want = [v[1] for v in best.values()]

    def order(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    assert sorted(got, key=order) == sorted(want, key=order)
