"""Plan properties: pruned scans, pushed filters, no Python row functions, and
results that do not depend on partition count or session time zone."""

from __future__ import annotations

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from shiftcast.operators import demand as D
from shiftcast.operators.schedule import replay_forecast
from shiftcast.plans import alert_jobs, schedule_jobs
from shiftcast.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_demand_scan_reads_only_deciding_columns(spark, sf_dir):
    plan = _plan(D.hourly_demand_from_raw(read_table(spark, sf_dir, "fct_orders")))
    assert "ReadSchema: struct<id:bigint,place_id:bigint,user_id:bigint,created:bigint,updated:bigint>" in plan
    assert "EvalPython" not in plan


def test_written_demand_prunes_dates(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="run-") + "/demand"
    D.write_demand(D.hourly_demand_from_raw(read_table(spark, sf_dir, "fct_orders")), path)
    demand = D.read_demand(spark, path)
    plan = _plan(replay_forecast(demand))
    assert "PartitionFilters: [isnotnull(date" in plan


def test_no_python_row_functions_in_schedule_and_alert_jobs(spark, sf_dir):
    for df in (
        schedule_jobs.replay_schedule(spark, sf_dir),
        schedule_jobs.demand_heatmap(spark, sf_dir),
        alert_jobs.staffing_alerts_job(spark, sf_dir),
        alert_jobs.alert_summary(spark, sf_dir),
    ):
        assert "EvalPython" not in _plan(df)


def test_demand_ignores_session_zone_and_partitioning(spark, odd_dir):
    raw = read_table(spark, odd_dir, "fct_orders")
    base = D.hourly_demand_from_raw(raw).collect()
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = D.hourly_demand_from_raw(raw.repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert sorted(base) == sorted(other)


def test_one_place_alone_equals_its_slice(spark, sf_dir):
    raw = read_table(spark, sf_dir, "fct_orders")
    everyone = D.hourly_demand_from_raw(raw)
    place = everyone.groupBy("place_id").agg(F.sum("orders").alias("n")).orderBy(F.desc("n")).first()["place_id"]
    # Every version of every order that ever named the place: its kept version,
    # and so its slot, is the same as in the whole table.
    ids = raw.where(F.col("place_id") == place).select("id").distinct()
    alone = D.hourly_demand_from_raw(raw.join(ids, "id", "left_semi")).where(F.col("place_id") == place)
    assert sorted(alone.collect()) == sorted(everyone.where(F.col("place_id") == place).collect())
