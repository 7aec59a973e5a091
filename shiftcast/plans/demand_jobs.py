"""Jobs that build and profile hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import campaigns as C
from shiftcast.operators import demand as D
from shiftcast.operators.features import demand_features as add_features
from shiftcast.operators.items import most_ordered_items as rank_items
from shiftcast.operators.sketches import approx_order_quantiles, approx_top_places as top_share_places
from shiftcast.plans import inputs
from shiftcast.session import work_path
from shiftcast.sources.tables import read_hourly_demand, read_table, require_columns, table_path


def build_hourly_demand(spark: SparkSession, data_dir: str, out_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean the orders, count them per place, UTC date and hour, and write the
    demand table partitioned by date (replacing earlier output).  ``fmt`` is the
    orders' format, Parquet or headed CSV."""
    require_columns(spark, data_dir, "fct_orders", ("place_id", "created"), fmt)
    out_path = out_path or work_path(spark, "hourly_demand")
    D.write_demand(D.hourly_demand_from_raw(read_table(spark, data_dir, "fct_orders", fmt)), out_path)
    return D.read_demand(spark, out_path)


def import_demand_history(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Take over an hourly demand history kept as a headed CSV file as the history of ``data_dir``.

    Columns are found by name (see :func:`read_hourly_demand`).  Forecasts, hold-out
    scores and backtests of that folder then read it, as long as it holds no orders.
    """
    path = table_path(data_dir, inputs.DEMAND_TABLE)
    D.write_demand(read_hourly_demand(spark, csv_path, "csv"), path)
    return D.read_demand(spark, path)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dataset_stats(inputs.demand(spark, data_dir))


def place_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.place_stats(inputs.demand(spark, data_dir))


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_places(inputs.demand(spark, data_dir), 10)


def list_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.list_places(inputs.demand(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.history_summary(inputs.demand(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.hourly_pattern(inputs.demand(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.weekday_pattern(inputs.demand(spark, data_dir))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_features(inputs.demand(spark, data_dir))


def most_ordered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = D.current_orders(read_table(spark, data_dir, "fct_orders"), ["place_id", "created"])
    counted = D.order_slots(orders, keep=("id",)).select("id", "place_id")
    return rank_items(counted, read_table(spark, data_dir, "fct_order_items"), 10)


def approx_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_share_places(inputs.demand(spark, data_dir), 0.01)


def approx_hourly_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_quantiles(inputs.demand(spark, data_dir))


def campaign_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.campaign_demand_uplift(inputs.demand(spark, data_dir), read_table(spark, data_dir, "dim_campaigns"))
