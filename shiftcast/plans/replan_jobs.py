"""What-if re-planning jobs against the replay schedule."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import replan as P
from shiftcast.plans import inputs
from shiftcast.session import work_path
from shiftcast.sources.sinks import replace_table
from shiftcast.sources.tables import read_table


def _args(spark: SparkSession, data_dir: str):
    return inputs.replay_schedule(spark, data_dir), read_table(spark, data_dir, "disruption_requests")


def affected_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.affected_slots(*_args(spark, data_dir))


def replan_call_off(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.replan_call_off(*_args(spark, data_dir))


def replan_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.replan_demand_uplift(*_args(spark, data_dir))


def replan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.replan_changes(*_args(spark, data_dir))


def disruption_replanning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine invalid requests with their reason, write the changed slots and
    the per-request summary with its advice line, and return the summary."""
    out_dir = out_dir or work_path(spark, "replanning")
    schedule, requests = _args(spark, data_dir)
    replace_table(P.invalid_requests(requests), os.path.join(out_dir, "quarantine"))
    replace_table(P.replan_changes(schedule, requests), os.path.join(out_dir, "changes"))
    summary_path = os.path.join(out_dir, "summary")
    summary = P.replan_summary(schedule, requests)
    replace_table(P.with_replan_advice(summary, requests), summary_path)
    return spark.read.parquet(summary_path).select(*summary.columns)
