"""Table lifecycle: create, replace, overwrite, rename, and failures that must keep data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ridelake.session import new_token, run_dir
from ridelake.sinks.tables import (
    TableExistsError,
    TableMissingError,
    create_table,
    ensure_namespace,
    overwrite_table,
    read_table,
    rename_table,
    replace_table,
    table_exists,
    table_provider,
)


@pytest.fixture
def ns(spark):
    name = f"t_{new_token()}"
    ensure_namespace(spark, name, f"{run_dir(spark, 'tables')}/{name}.db")
    return name


def _versions(spark, ns):
    return [t.name for t in spark.catalog.listTables(ns) if "__" in t.name]


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_create_twice_errors_and_keeps_first(spark, ns):
    create_table(spark.range(3), f"{ns}.a")
    with pytest.raises(TableExistsError):
        create_table(spark.range(10), f"{ns}.a")
    assert _ids(read_table(spark, f"{ns}.a")) == [0, 1, 2]


def test_create_makes_missing_namespace(spark):
    name = f"fresh_{new_token()}"
    create_table(spark.range(2), f"{name}.a")
    assert table_exists(spark, f"{name}.a")


def test_replace_missing_then_again_keeps_latest(spark, ns):
    replace_table(spark.range(3), f"{ns}.r")
    replace_table(spark.range(5, 7), f"{ns}.r")
    assert _ids(read_table(spark, f"{ns}.r")) == [5, 6]
    replace_table(spark.range(7, 9), f"{ns}.r")
    assert _ids(read_table(spark, f"{ns}.r")) == [7, 8]
    assert len(_versions(spark, ns)) == 2  # the current one, and the one before for its readers
    replace_table(spark.range(1), f"{ns}.r", keep_previous=False)
    assert len(_versions(spark, ns)) == 1


def test_overwrite_with_other_columns(spark, ns):
    create_table(spark.range(3), f"{ns}.o")
    overwrite_table(spark.createDataFrame([("x", 1.5)], "code string, price double"), f"{ns}.o")
    back = read_table(spark, f"{ns}.o")
    assert back.columns == ["code", "price"]
    assert [tuple(r) for r in back.collect()] == [("x", 1.5)]


def test_overwrite_missing_table_is_error(spark, ns):
    with pytest.raises(TableMissingError):
        overwrite_table(spark.range(1), f"{ns}.nothing")


def test_failed_replace_keeps_old_table(spark, ns):
    create_table(spark.range(3), f"{ns}.keep")
    failing = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, f"{ns}.keep")
    assert _ids(read_table(spark, f"{ns}.keep")) == [0, 1, 2]
    assert [t.name for t in spark.catalog.listTables(ns) if "__" not in t.name] == ["keep"]
    assert len(_versions(spark, ns)) == 1


def test_replace_may_read_its_own_target(spark, ns):
    create_table(spark.range(3), f"{ns}.self")
    replace_table(read_table(spark, f"{ns}.self").where("id > 0"), f"{ns}.self")
    assert _ids(read_table(spark, f"{ns}.self")) == [1, 2]


def test_replace_partitioned_table_stays_readable(spark, ns):
    df = spark.range(12).withColumn("part", (F.col("id") % 3).cast("int"))
    replace_table(df, f"{ns}.p", partition_by=["part"])
    replace_table(df.where("id < 6"), f"{ns}.p", partition_by=["part"])
    back = read_table(spark, f"{ns}.p")
    assert _ids(back) == [0, 1, 2, 3, 4, 5]
    assert back.where("part = 1").count() == 2


def test_rename_moves_rows_and_drops_old_name(spark, ns):
    create_table(spark.range(4), f"{ns}.products_test")
    rename_table(spark, f"{ns}.products_test", f"{ns}.products")
    assert not table_exists(spark, f"{ns}.products_test")
    assert _ids(read_table(spark, f"{ns}.products")) == [0, 1, 2, 3]


def test_rename_onto_existing_is_error_and_both_intact(spark, ns):
    create_table(spark.range(2), f"{ns}.a")
    create_table(spark.range(5, 8), f"{ns}.b")
    with pytest.raises(TableExistsError):
        rename_table(spark, f"{ns}.a", f"{ns}.b")
    assert _ids(read_table(spark, f"{ns}.a")) == [0, 1]
    assert _ids(read_table(spark, f"{ns}.b")) == [5, 6, 7]


def test_rename_missing_is_error(spark, ns):
    with pytest.raises(TableMissingError):
        rename_table(spark, f"{ns}.ghost", f"{ns}.b")


def test_rename_across_namespaces_is_refused(spark, ns):
    create_table(spark.range(2), f"{ns}.a")
    with pytest.raises(ValueError):
        rename_table(spark, f"{ns}.a", f"other_{ns}.a")


def test_read_missing_table_names_it(spark, ns):
    with pytest.raises(TableMissingError, match=f"{ns}.absent"):
        read_table(spark, f"{ns}.absent")


def test_table_format_is_configurable(spark, ns):
    create_table(spark.range(3), f"{ns}.orc_table", fmt="orc")
    assert table_provider(spark, f"{ns}.orc_table") == "orc"


def test_unknown_format_fails_before_touching_anything(spark, ns):
    with pytest.raises((AnalysisException, Exception)):
        create_table(spark.range(3), f"{ns}.d", fmt="no_such_format")
    assert not table_exists(spark, f"{ns}.d")


def test_transactional_format_replace_leaves_old_table_when_unavailable(spark, ns):
    # Delta is not installed here: the atomic replace path must fail cleanly
    # and leave the existing table as it was.
    create_table(spark.range(3), f"{ns}.t")
    with pytest.raises(Exception):
        replace_table(spark.range(5), f"{ns}.t", fmt="delta")
    assert _ids(read_table(spark, f"{ns}.t")) == [0, 1, 2]


def test_failed_replace_of_partitioned_table_keeps_it(spark, ns):
    df = spark.range(9).withColumn("part", (F.col("id") % 3).cast("int"))
    replace_table(df, f"{ns}.pp", partition_by=["part"])
    failing = df.select(F.raise_error(F.lit("boom")).cast("long").alias("id"), "part")
    with pytest.raises(Exception):
        replace_table(failing, f"{ns}.pp", partition_by=["part"])
    back = read_table(spark, f"{ns}.pp")
    assert _ids(back) == list(range(9))
    assert back.where("part = 2").count() == 3
    replace_table(df.where("id >= 6"), f"{ns}.pp", partition_by=["part"])
    assert _ids(read_table(spark, f"{ns}.pp")) == [6, 7, 8]


def test_readers_find_a_table_at_every_step_of_a_replacement(spark, ns, monkeypatch):
    create_table(spark.range(3), f"{ns}.r")
    began = read_table(spark, f"{ns}.r")
    seen, spark_sql = set(), type(spark).sql

    def watched(session, query, *args, **kwargs):
        seen.add(spark_sql(spark, f"SELECT count(*) FROM {ns}.r").first()[0])
        return spark_sql(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", watched)
    overwrite_table(spark.createDataFrame([("x",)] * 5, "code string"), f"{ns}.r")
    monkeypatch.undo()
    assert seen <= {3, 5} and 3 in seen
    assert began.count() == 3
    assert read_table(spark, f"{ns}.r").columns == ["code"]


def test_a_table_made_elsewhere_is_not_replaced(spark, ns):
    spark.range(3).write.saveAsTable(f"{ns}.plain")
    with pytest.raises(TableExistsError, match="plain"):
        replace_table(spark.range(9), f"{ns}.plain")
    assert _ids(read_table(spark, f"{ns}.plain")) == [0, 1, 2]


def test_a_partitioned_table_made_elsewhere_keeps_its_rows_when_renamed(spark, ns):
    spark.range(6).withColumn("part", F.col("id") % 2).write.partitionBy("part").saveAsTable(f"{ns}.old")
    rename_table(spark, f"{ns}.old", f"{ns}.new")
    assert _ids(read_table(spark, f"{ns}.new")) == list(range(6))
