"""Overload warnings kept current by a Structured Streaming query over arriving order files."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftcast.operators.roster import counted_shifts, order_arrivals, overload_warnings, staff_on_duty
from shiftcast.session import ensure_checkpoint_dir
from shiftcast.sources.sinks import add_rows
from shiftcast.sources.tables import read_written
from shiftcast.streaming.demand_stream import arriving_orders

ARRIVALS = "place_id BIGINT, hour INT, id BIGINT, received_at TIMESTAMP, date DATE"
WARNINGS = "place_id BIGINT, hour INT, rostered_staff INT, orders BIGINT, warned_at TIMESTAMP, date DATE"


def start_overload_stream(spark: SparkSession, source: str, shifts: DataFrame, root: str) -> tuple[StreamingQuery, Callable[[], DataFrame]]:
    """Stream the orders at ``source`` against the roster ``shifts``; also gives a reader of the warnings so far.

    Under ``root`` lie the orders' first arrivals per slot and the warnings, both by date.
    A micro-batch adds the arrivals that are new or earlier than known, and then the
    warnings that the dates of its orders now give.  So a batch that Spark repeats after a
    stop changes nothing, and no order or warning is lost or counted twice.  The roster
    must stay the same for one ``root``: it is cleaned once, and the staff of a date are
    counted when its first orders arrive, so more batches take no more work on it.
    """
    ensure_checkpoint_dir(spark)
    arrivals_path, warnings_path = os.path.join(root, "arrivals"), os.path.join(root, "warnings")

    counted: dict[dt.date, DataFrame] = {}

    @cache
    def cleaned_shifts() -> DataFrame:
        return counted_shifts(shifts).checkpoint()

    def on_duty(dates: list[dt.date]) -> DataFrame:
        if new := [date for date in dates if date not in counted]:
            staff = staff_on_duty(cleaned_shifts(), new[0], new[-1]).where(F.col("date").isin(new)).checkpoint()
            counted.update(dict.fromkeys(new, staff))
        tables = {id(counted[date]): counted[date] for date in dates}
        return reduce(DataFrame.unionByName, tables.values()).where(F.col("date").isin(dates))

    def warnings() -> DataFrame:
        """Late orders only raise an hour's count and move its warning forward."""
        found = read_written(spark, warnings_path, WARNINGS).groupBy("place_id", "date", "hour")
        return found.agg(F.max("rostered_staff").alias("rostered_staff"), F.max("orders").alias("orders"), F.min("warned_at").alias("warned_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = order_arrivals(batch).checkpoint()
        dates = sorted(row["date"] for row in new.select("date").distinct().collect())
        if not dates:
            return
        held = read_written(spark, arrivals_path, ARRIVALS).where(F.col("date").isin(dates)).withColumn("held", F.col("received_at"))
        both = held.unionByName(new, allowMissingColumns=True).groupBy("place_id", "date", "hour", "id")
        known = both.agg(F.min("received_at").alias("received_at"), F.min("held").alias("held")).checkpoint()
        add_rows(known.where("held is null or received_at < held").drop("held"), arrivals_path, "date")
        current = overload_warnings(known.drop("held"), on_duty(dates))
        add_rows(current.exceptAll(warnings().where(F.col("date").isin(dates))), warnings_path, "date")

    writer = arriving_orders(spark, source).writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(root, "_stream"))
    return writer.trigger(availableNow=True).start(), warnings
