"""Hourly demand and the history profiles read from it.

Hourly demand has one row per place, UTC date and hour that had at least one
order: ``place_id, date, hour, weekday, orders``.  Hours without orders have
no row, so means over demand rows are means over busy hours only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcast.functions.calendar import day_name, day_of_week
from shiftcast.functions.epoch import EPOCH_MAX_SECONDS, utc_date_of_seconds, utc_hour_of_seconds
from shiftcast.functions.staffing import round_half_even
from shiftcast.operators.cleaning import clean_values, columns_deciding, finish_table, normalize_columns, sensitive_columns
from shiftcast.sources.sinks import replace_table

DEMAND_SCHEMA = "place_id BIGINT, date DATE, hour INT, weekday STRING, orders BIGINT"


def current_orders(raw_orders: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """The kept version of every order id, by the generic cleaning rules.

    With ``wanted``, only the columns that decide those values of the kept
    row are read (see :func:`columns_deciding`), so the scan prunes the rest.
    Epoch columns are left as seconds: conversion is monotonic, so the kept
    row is the same, and demand reads the seconds directly.
    """
    named = normalize_columns(raw_orders)
    named = named.drop(*sensitive_columns(named))
    missing = [c for c in (wanted or []) if c not in named.columns]
    if missing:
        raise ValueError(f"orders lack required columns {missing}")
    if wanted is not None:
        named = named.select(*columns_deciding(named.columns, wanted))
    return finish_table(clean_values(named))


def _slot_parts(orders: DataFrame):
    """(counted, date, hour) expressions for an order table.

    Accepts ``created`` as epoch seconds or as a UTC (NTZ) timestamp.  An order
    counts when it has a place and a creation time within the accepted range.
    """
    missing = [c for c in ("place_id", "created") if c not in orders.columns]
    if missing:
        raise ValueError(f"orders lack required columns {missing}")
    created = F.col("created")
    ctype = orders.schema["created"].dataType
    if isinstance(ctype, (T.TimestampNTZType, T.TimestampType)):
        date, hour = F.to_date(created), F.hour(created)
        valid = created.isNotNull()
    else:
        seconds = created.cast("long")
        date, hour = utc_date_of_seconds(seconds), utc_hour_of_seconds(seconds)
        valid = seconds.between(0, EPOCH_MAX_SECONDS)
    return F.col("place_id").isNotNull() & valid, date, hour


def order_slots(orders: DataFrame, keep=()) -> DataFrame:
    """Counted orders with their slot (place_id, UTC date, hour) and any ``keep`` columns."""
    counted, date, hour = _slot_parts(orders)
    return orders.where(counted).select(
        *keep, F.col("place_id").cast("long").alias("place_id"), date.alias("date"), hour.cast("int").alias("hour")
    )


def order_slot(orders: DataFrame) -> Column:
    """The slot (place_id, UTC date, hour) that each order counts in; null for orders that don't count."""
    counted, date, hour = _slot_parts(orders)
    return F.when(counted, F.struct(F.col("place_id").cast("long").alias("place_id"), date.alias("date"), hour.cast("int").alias("hour")))


def hourly_demand(orders: DataFrame) -> DataFrame:
    """Count orders per place, UTC date and hour (one row per busy hour).

    ``orders`` must already hold one row per order (see :func:`current_orders`).
    Partial aggregation before the shuffle absorbs a place that holds a large
    share of all orders, since the key also includes date and hour.
    """
    counts = order_slots(orders).groupBy("place_id", "date", "hour").agg(F.count(F.lit(1)).alias("orders"))
    return counts.select("place_id", "date", "hour", day_name("date").alias("weekday"), "orders")


def hourly_demand_from_raw(raw_orders: DataFrame) -> DataFrame:
    return hourly_demand(current_orders(raw_orders, ["place_id", "created"]))


def write_demand(demand: DataFrame, path: str) -> None:
    """Write demand partitioned by date, replacing earlier output.

    Rows are grouped by date first so each date lands in few files, and a large
    date is split over tasks; later jobs prune to the dates they need.
    """
    replace_table(demand.hint("rebalance", "date"), path, partition_by=["date"])


def read_demand(spark, path: str) -> DataFrame:
    return spark.read.schema(DEMAND_SCHEMA).parquet(path).select("place_id", "date", "hour", "weekday", "orders")


# ---------------------------------------------------------------- profiles


def dataset_stats(demand: DataFrame) -> DataFrame:
    return demand.agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("place_id").alias("places"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("orders").cast("long").alias("total_orders"),
    )


def place_stats(demand: DataFrame) -> DataFrame:
    return demand.groupBy("place_id").agg(
        F.sum("orders").cast("long").alias("total_orders"),
        F.avg("orders").alias("avg_hourly_orders"),
    )


def top_places(demand: DataFrame, k: int = 10) -> DataFrame:
    """The k places with most orders, ties to the lower id, numbered 1..k."""
    totals = demand.groupBy("place_id").agg(F.sum("orders").cast("long").alias("total_orders"))
    top = totals.orderBy(F.desc("total_orders"), F.asc("place_id")).limit(k)
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("total_orders"), F.asc("place_id")))
    return top.select(rank.cast("int").alias("rank"), "place_id", "total_orders")


def list_places(demand: DataFrame) -> DataFrame:
    return demand.select("place_id").distinct()


def history_summary(demand: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Per place: demand rows, mean orders (2 decimals, half even) and maximum."""
    if places is not None:
        demand = demand.join(places.select("place_id"), "place_id", "left_semi")
    return demand.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("records"),
        round_half_even(F.avg("orders"), 2).alias("avg_orders"),
        F.max("orders").cast("long").alias("max_orders"),
    )


def hourly_pattern(demand: DataFrame) -> DataFrame:
    return demand.groupBy("place_id", "hour").agg(round_half_even(F.avg("orders"), 1).alias("avg_orders"))


def weekday_pattern(demand: DataFrame) -> DataFrame:
    """Mean hourly orders per place and weekday (a mean per demand hour, not per day)."""
    return (
        demand.groupBy("place_id", day_of_week("date").alias("day_of_week"))
        .agg(F.first(day_name("date")).alias("day_name"), round_half_even(F.avg("orders"), 1).alias("avg_orders"))
        .select("place_id", "day_of_week", "day_name", "avg_orders")
    )
