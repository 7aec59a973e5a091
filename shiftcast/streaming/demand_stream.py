"""Hourly demand maintained by a Structured Streaming query over arriving order files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftcast.sources.tables import RAW_SCHEMAS
from shiftcast.streaming.order_state import OrderStateStore


def arriving_orders(spark: SparkSession, source: str, max_files_per_trigger: int = 32) -> DataFrame:
    """The order table at ``source`` (one file or a folder of part files) as a stream."""
    # A stream takes a plain path for a folder; as a pattern it may be one file too.
    source = source.rstrip("/")
    reader = spark.readStream.schema(RAW_SCHEMAS["fct_orders"]).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def start_demand_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int = 32,
    available_now: bool = True,
) -> tuple[StreamingQuery, OrderStateStore]:
    """Stream the order table at ``source`` (one file or a folder of part files)
    into the order state and demand tables under ``root``.

    Every micro-batch is merged by :meth:`OrderStateStore.merge`.  Progress lies in the
    stream's own checkpoint next to the tables, so a restarted query goes on where it
    stopped; a batch that Spark repeats after a failure changes nothing.  No watermark
    is set: an order that arrives days late still counts.
    """
    store = OrderStateStore(spark, root)

    def merge(batch_df, batch_id: int) -> None:
        store.merge(batch_df)

    writer = arriving_orders(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(root, "_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), store
