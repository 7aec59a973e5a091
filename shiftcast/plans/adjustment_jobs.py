"""Jobs applying accepted alerts to the replay schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import adjustments as J
from shiftcast.plans import inputs
from shiftcast.plans.alert_jobs import alert_feed
from shiftcast.session import work_path
from shiftcast.sources.sinks import export_daily, export_schedule, write_tables
from shiftcast.sources.tables import read_table


def accepted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.accepted_alerts(alert_feed(spark, data_dir), read_table(spark, data_dir, "alert_clicks"))


def expand_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = alert_feed(spark, data_dir)
    accepted = J.accepted_alerts(alerts, read_table(spark, data_dir, "alert_clicks"))
    return J.expand_actions(accepted, alerts, inputs.replay_schedule(spark, data_dir))


def live_schedule_after_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.live_schedule(inputs.replay_schedule(spark, data_dir), expand_actions(spark, data_dir))


def adjustment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.adjustment_ledger(inputs.replay_schedule(spark, data_dir), expand_actions(spark, data_dir))


def overlay_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.overlay_adjustments(inputs.replay_schedule(spark, data_dir), adjustment_ledger(spark, data_dir))


def adjusted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.adjusted_kpis(live_schedule_after_actions(spark, data_dir))


def adjustment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.adjustment_impact(inputs.replay_schedule(spark, data_dir), adjustment_ledger(spark, data_dir))


def schedule_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The adjusted plan (ledger applied) as the exported CSV with display headers."""
    out_dir = out_dir or work_path(spark, "exports")
    export = export_schedule(overlay_adjustments(spark, data_dir))
    write_tables({"schedule": export}, out_dir, fmt="csv")
    return export


def daily_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day totals and staff range of the adjusted plan, as exported beside it."""
    out_dir = out_dir or work_path(spark, "exports")
    export = export_daily(overlay_adjustments(spark, data_dir))
    write_tables({"daily_summary": export}, out_dir, fmt="csv")
    return export
