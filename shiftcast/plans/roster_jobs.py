"""Jobs that set the roster against forecasts, arriving orders and sales."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import roster as R
from shiftcast.operators.demand import current_orders
from shiftcast.plans.schedule_jobs import forecast_all_places
from shiftcast.session import ensure_checkpoint_dir, folder_tag, work_path
from shiftcast.sources.sinks import replace_table
from shiftcast.sources.tables import read_table, table_path
from shiftcast.streaming.overload_stream import start_overload_stream


def roster_coverage(spark: SparkSession, data_dir: str, alerts_path: str | None = None) -> DataFrame:
    """Next week's forecast staff against the roster; understaffed hours replace the table of staffing alerts."""
    ensure_checkpoint_dir(spark)
    coverage = R.roster_coverage(forecast_all_places(spark, data_dir), read_table(spark, data_dir, "staff_shifts")).checkpoint()
    replace_table(coverage.where("shortage > 0"), alerts_path or work_path(spark, "roster_alerts", folder_tag(data_dir)))
    return coverage


def weekly_labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = current_orders(read_table(spark, data_dir, "fct_orders"), ["place_id", "created", "total_amount", "status"])
    return R.weekly_labour_cost(orders, read_table(spark, data_dir, "staff_shifts"))


def live_overload_warnings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Warnings of hours that outgrow their staff, from a stream of the folder's order files, drained."""
    root = root or os.path.join(work_path(spark, "overload"), folder_tag(data_dir))
    query, warnings = start_overload_stream(spark, table_path(data_dir, "fct_orders"), read_table(spark, data_dir, "staff_shifts"), root)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return warnings()
