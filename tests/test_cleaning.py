"""Generic cleaning rules on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcast.operators import cleaning as C


def test_column_names_normalize_and_collide():
    assert C.normalize_column_name("Place ID") == "place_id"
    assert C.normalize_column_name("__Total--Amount") == "total_amount"
    assert C.normalize_column_name("First Name") == "first_name"
    assert C.normalize_column_name("firstName") == "firstname"
    assert C.normalize_column_name("already_clean") == "already_clean"
    with pytest.raises(ValueError):
        C.normalized_names(["Place ID", "place_id"])


def test_sensitive_names_dropped_but_near_names_kept(spark):
    df = spark.createDataFrame([(1, "a", "b", "c", "d")], "id INT, `First Name` STRING, firstName STRING, customer_email STRING, note STRING")
    named = C.normalize_columns(df)
    assert C.sensitive_columns(named) == ["first_name"]
    assert C.drop_sensitive(named).columns == ["id", "firstname", "customer_email", "note"]


def test_text_trimmed_and_null_tokens(spark):
    values = ["\tcompleted ", "  NULL\t", "Null", "", "nan", "None", "null", "NaN", " x ", "　y ", None]
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r[0] for r in C.clean_values(df).collect()]
    assert got == ["completed", None, "Null", None, None, None, None, None, "x", "y", None]


def test_strip_matches_python_for_all_white_space(spark):
    chars = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["\x1c", "\x1f", "​", "﻿"]
    rows = [(f"{ch}a{ch}",) for ch in chars]
    got = [r[0] for r in C.clean_values(spark.createDataFrame(rows, "s STRING")).collect()]
    assert got == [r[0].strip() for r in rows]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x DOUBLE")
    assert [r[0] for r in C.clean_values(df).collect()] == [None, 1.5, None]


def test_epoch_detection_whole_column(spark):
    df = spark.createDataFrame(
        [(0, -1, 1, None, 15, "abc"), (4102444800, 5, 4102444801, None, 15, "100")],
        "created BIGINT, updated BIGINT, activated BIGINT, pickup_time BIGINT, prep_time BIGINT, end_date_time STRING",
    )
    stats = {s.column_name: s for s in C.epoch_column_stats(df)}
    assert stats["created"].converted
    assert not stats["updated"].converted
    assert not stats["activated"].converted
    assert not stats["pickup_time"].converted and stats["pickup_time"].non_null == 0
    assert stats["prep_time"].converted
    assert stats["end_date_time"].converted and stats["end_date_time"].non_null == 1


def test_epoch_conversion_ignores_session_zone(spark):
    df = spark.createDataFrame([(1614960382, "abc"), (1615248000, "1637324088")], "created BIGINT, end_date_time STRING")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = C.convert_epoch_columns(df, ["created", "end_date_time"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0]["created"] == dt.datetime(2021, 3, 5, 16, 6, 22)
    assert rows[1]["created"] == dt.datetime(2021, 3, 9, 0, 0, 0)
    assert rows[0]["end_date_time"] is None
    assert rows[1]["end_date_time"] == dt.datetime(2021, 11, 19, 12, 14, 48)


def test_keep_latest_rules(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (None, 1, "x"), (None, 2, "y"), (2, 7, "z"), (2, 7, "a")],
        "id BIGINT, updated BIGINT, v STRING",
    )
    got = {r["id"]: (r["updated"], r["v"]) for r in C.keep_latest(df).collect()}
    assert got == {1: (5, "b"), None: (2, "y"), 2: (7, "a")}
    no_version = spark.createDataFrame([(1, "a"), (1, "b")], "id BIGINT, v STRING")
    assert C.keep_latest(no_version).count() == 2


def test_keep_latest_does_not_depend_on_partitioning(spark):
    rows = [(i % 7, (i * 13) % 5 if i % 3 else None, str(i % 4)) for i in range(200)]
    df = spark.createDataFrame(rows, "id BIGINT, updated BIGINT, v STRING")
    a = sorted(C.keep_latest(df.repartition(1)).collect())
    b = sorted(C.keep_latest(df.repartition(13)).collect())
    assert a == b


def test_clean_table_collapses_rows_differing_in_dropped_or_padded_columns(spark):
    # Made-up rows: names and e-mail addresses are invented for the test.
    df = spark.createDataFrame(
        [(1, "ann@example.com", " ok", 1614960382), (1, "bob@example.com", "ok ", 1614960382), (2, None, "NULL", None)],
        "ID BIGINT, Email STRING, Status STRING, Created BIGINT",
    )
    out = C.clean_table(df)
    assert out.columns == ["id", "status", "created"]
    rows = sorted(out.collect(), key=lambda r: r["id"])
    assert len(rows) == 2
    assert rows[0]["status"] == "ok" and rows[0]["created"] == dt.datetime(2021, 3, 5, 16, 6, 22)
    assert rows[1]["status"] is None


def test_rule_three_steps_compose(spark):
    df = spark.createDataFrame([(" NULL ", float("nan")), ("\\tok", 1.0)], "s STRING, x DOUBLE")
    assert [r[0] for r in C.trim_strings(df).collect()] == ["NULL", "\\tok"]
    assert [r[0] for r in C.normalize_nulls(C.trim_strings(df)).collect()] == [None, "\\tok"]
    assert [r[1] for r in C.nan_to_null(df).collect()] == [None, 1.0]
