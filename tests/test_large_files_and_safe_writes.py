"""CSV files read by many tasks, tables replaced only once complete, and histories without rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from shiftcast.operators import features as Fe
from shiftcast.operators import model as M
from shiftcast.operators import schedule as S
from shiftcast.plans import model_jobs, schedule_jobs
from shiftcast.sources.csv import CSV_FORMAT, read_csv_text
from shiftcast.sources.csv_records import csv_records
from shiftcast.sources.sinks import replace_table
from shiftcast.sources.tables import RAW_SCHEMAS, read_hourly_demand


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_csv(seed: int, rows: int, end: str) -> str:
    """Made-up records whose quoted fields hold line breaks, quotes, commas and header-like text."""
    r = random.Random(seed)
    parts = ["word", "\n", '""', ",", "\r\n", " ", "a,b", "é", "\n\n", "id,note"]
    lines = ["id,note,last"]
    for i in range(rows):
        note = "".join(r.choice(parts) for _ in range(r.choice((0, 1, 3, 200 if r.random() < 0.1 else 5))))
        lines.append(f'{i},"{note}",{r.choice(("x", "", chr(34) + "y" + chr(10) + chr(34)))}')
    return end.join(lines) + end * (seed % 2)


@pytest.mark.parametrize("seed,end", [(0, "\n"), (1, "\n"), (2, "\r\n"), (3, "\r\n")])
def test_many_tasks_read_what_one_task_reads(spark, small_splits, seed, end):
    folder = tempfile.mkdtemp(prefix="run-")
    for number in range(2):
        with open(os.path.join(folder, f"{number}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(made_csv(10 * seed + seed % 2 + 2 * number, 120, end))
    assert csv_records(spark, folder).rdd.getNumPartitions() > 8
    one_task = spark.read.options(**CSV_FORMAT, header=True, multiLine=True).csv(folder)
    found = read_csv_text(spark, folder, multi_line=True)
    if end == "\r\n":  # One task makes every line break in a field a plain one; many leave fields as they are.
        assert found.where(F.contains("note", F.lit("\r\n"))).count() > 50
        found = found.select(*[F.replace(c, F.lit("\r\n"), F.lit("\n")).alias(c) for c in found.columns])
    expected = [tuple(v or None for v in row) for row in one_task.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert len(expected) == 240


def test_a_demand_csv_is_read_by_its_column_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "demand.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("source,date,hour,place_id,orders\nshop,2024-01-08,9,9007199254740993.0,4\nshop,2024-01-09,23,94025.0,1\n")
    rows = sorted(map(tuple, read_hourly_demand(spark, path, "csv").collect()))
    assert rows == [(94025, dt.date(2024, 1, 9), 23, "Tuesday", 1), (9007199254740993, dt.date(2024, 1, 8), 9, "Monday", 4)]
    with open(path, "w", encoding="utf-8") as file:
        file.write("date,hour,place_id\n2024-01-08,9,1\n")
    with pytest.raises(ValueError, match="orders"):
        read_hourly_demand(spark, path, "csv")


def test_a_write_that_fails_leaves_the_earlier_table_and_none_is_deleted(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    for rows in (3, 5, 4):
        replace_table(spark.range(rows), path)
        with pytest.raises(Exception, match="made to fail"):
            replace_table(failing, path)
        assert spark.read.parquet(path).count() == rows
    replace_table(spark.read.parquet(path).where("id > 1"), path)
    earlier = [name for name in os.listdir(os.path.dirname(path)) if name.startswith("table.before-")]
    assert spark.read.parquet(path).count() == 2
    assert sorted(spark.read.parquet(f"{os.path.dirname(path)}/{name}").count() for name in earlier) == [3, 4, 5]


def test_an_empty_history_gives_empty_plans(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], RAW_SCHEMAS["fct_orders"]).write.parquet(os.path.join(folder, "fct_orders.parquet"))
    plan = schedule_jobs.forecast_all_places(spark, folder)
    assert plan.columns == list(S.SCHEDULE_COLUMNS) and plan.isEmpty()
    scored = model_jobs.score_holdout(spark, folder)
    assert scored.columns == ["place_id", "date", "hour", "orders", "prediction", "residual"] and scored.isEmpty()
    backtest = schedule_jobs.staffing_backtest(spark, folder)
    assert backtest.columns[-2:] == ["shortage", "surplus"] and backtest.isEmpty()


def test_the_forest_uses_more_tasks_for_more_rows(spark):
    days = spark.range(3000).selectExpr("id % 7 as place_id", "date_add(date'2024-01-01', int(id / 100)) as date", "int(6 + id % 18) as hour", "1 + id % 5 as orders")
    rows = Fe.demand_features(days)
    seen = []
    original = M._model_input
    M._model_input = lambda df, parts: seen.append(original(df, parts).rdd.getNumPartitions()) or original(df, parts)
    try:
        settings = M.ForestSettings(num_trees=2, max_depth=2, least_parts=2, rows_per_part=500)
        M.fit_demand_model(rows.limit(900), settings)
        M.fit_demand_model(rows, settings)
    finally:
        M._model_input = original
    assert seen == [2, 6]


def test_a_cut_that_the_sketch_misses_is_still_found(spark, monkeypatch):
    demand = spark.range(4000).selectExpr("id * 37 % 4000 as place_id", "date'2024-01-01' as date", "9 as hour", "1L as orders")
    monkeypatch.setattr(Fe, "SKETCH_ERROR", 1e-7)
    monkeypatch.setattr(Fe, "SKETCH_SIZE", 8)
    assert Fe.train_cutoff(demand, 0.8) == (dt.date(2024, 1, 1), 3199, 9)
