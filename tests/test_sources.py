"""CSV reading, catalog loading and writers, by exact round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from shiftcast.sources.csv import READER_NULL_TOKENS, read_csv_table
from shiftcast.sources.sinks import export_daily, export_schedule, write_tables
from shiftcast.sources.tables import load_catalog, read_table


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_null_tokens_keep_a_numeric_column_numeric(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "t.csv")
    lines = ["id,amount,label"] + [f"{i},{tok},x{i}" for i, tok in enumerate(READER_NULL_TOKENS)] + ["99,2.5,y"]
    _write(path, "\n".join(lines) + "\n")
    df = read_csv_table(spark, path)
    assert dict(df.dtypes) == {"id": "bigint", "amount": "double", "label": "string"}
    rows = df.orderBy("id").collect()
    assert [r["amount"] for r in rows[:-1]] == [None] * len(READER_NULL_TOKENS)
    assert rows[-1]["amount"] == 2.5


def test_quoted_fields_survive(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "q.csv")
    _write(path, 'id,note\n1,"said ""hi"""\n2,"two\nlines"\n')
    rows = read_csv_table(spark, path, multi_line=True).orderBy("id").collect()
    assert [r["note"] for r in rows] == ['said "hi"', "two\nlines"]


def test_catalog_skips_missing_and_fails_when_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(1, 2)], "id BIGINT, user_id BIGINT").write.parquet(os.path.join(folder, "extra.parquet"))
    tables = load_catalog(spark, folder, ("extra", "fct_orders"))
    assert list(tables) == ["extra"]
    with pytest.raises(FileNotFoundError):
        load_catalog(spark, folder, ("fct_orders",))


def test_write_tables_round_trip(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    df = read_table(spark, sf_dir, "dim_campaigns")
    paths = write_tables({"campaigns": df}, folder)
    back = spark.read.parquet(paths["campaigns"])
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_exports_use_display_headers(spark):
    import datetime as dt

    sched = spark.createDataFrame(
        [(1, dt.date(2024, 2, 17), 6, "Saturday", "Morning", 3, 2), (1, dt.date(2024, 2, 17), 23, "Saturday", "Night", 9, 2)],
        "place_id BIGINT, date DATE, hour INT, day_name STRING, shift STRING, predicted_orders BIGINT, staff_needed INT",
    )
    out = export_schedule(sched).orderBy("Hour").collect()
    assert out[0].asDict() == {"Place": 1, "Date": "2024-02-17", "Day": "Saturday", "Hour": "23:00", "Shift": "Night", "Predicted Orders": 9, "Staff Needed": 2}
    assert export_schedule(sched, pad_hour=True).orderBy("Hour").first()["Hour"] == "06:00"
    daily = export_daily(sched).first().asDict()
    assert daily == {"Place": 1, "Date": "2024-02-17", "Day": "Saturday", "Total Orders": 12, "Min Staff": 2, "Max Staff": 2}


def test_declared_types_are_read_by_name_and_null_tokens_stay_null(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "t.csv")
    _write(path, 'label,id,extra,seen,tags\nNA,1.0,x,2024-01-08T09:00:00.000Z,"[""a"",""b""]"\nNULL,2,y,NaN,\n')
    rows = read_csv_table(spark, path, "id BIGINT, label STRING, seen TIMESTAMP, tags ARRAY<STRING>, absent INT").orderBy("id").collect()
    assert [(r["id"], r["label"], r["tags"], r["absent"]) for r in rows] == [(1, None, ["a", "b"], None), (2, None, None, None)]
    assert rows[0]["seen"].isoformat() == "2024-01-08T09:00:00" and rows[1]["seen"] is None
