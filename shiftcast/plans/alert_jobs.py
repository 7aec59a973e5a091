"""Alert jobs over a schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import alerts as A
from shiftcast.operators import model as M
from shiftcast.operators import schedule as S
from shiftcast.plans import inputs
from shiftcast.session import work_path
from shiftcast.sources.sinks import replace_table


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_profile(inputs.replay_schedule(spark, data_dir))


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.spike_alerts(daily_profile(spark, data_dir))


def low_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-demand alerts on the unclamped need, the basis under which the rule can fire."""
    return A.low_demand_alerts(daily_profile(spark, data_dir), basis="required")


def weekend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekend_alerts(daily_profile(spark, data_dir))


def lunch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.lunch_alerts(daily_profile(spark, data_dir))


def dinner_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dinner_alerts(daily_profile(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked feed of the replay schedule (low demand on the scheduled basis)."""
    return A.alert_feed(daily_profile(spark, data_dir), low_basis="scheduled")


def staffing_alerts_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the ranked alert feed of every place's schedule, with the text
    planners read, replacing the previous run's; return the feed's rows."""
    out_path = out_path or work_path(spark, "alert_feed")
    replace_table(A.with_alert_text(alert_feed(spark, data_dir)), out_path)
    return spark.read.parquet(out_path).select(*A.ALERT_COLUMNS, "alert_rank")


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_summary(inputs.replay_schedule(spark, data_dir), alert_feed(spark, data_dir))


def forecast_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rules raised on next week's learned forecast of every place."""
    demand = inputs.demand(spark, data_dir)
    schedule = S.build_schedule(M.predict_demand(inputs.model(spark, data_dir, "all"), S.forecast_grid(demand)))
    return A.alert_feed(A.daily_profile(schedule), low_basis="scheduled")
