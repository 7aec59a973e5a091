"""Writers for cleaned tables, schedules and their display exports."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Display headers of a schedule export and of its daily summary.
SCHEDULE_EXPORT_HEADERS = ("Date", "Day", "Hour", "Shift", "Predicted Orders", "Staff Needed")
DAILY_EXPORT_HEADERS = ("Date", "Day", "Total Orders", "Min Staff", "Max Staff")


#: How values are written to CSV: quotes doubled, outer spaces kept, times in UTC to the microsecond.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Move the folder ``new`` to ``path``.  What lay there is never deleted: it stays as ``<path>.before-<UTC time>-<id>``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    aside = f"{path}.before-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    complete, current, earlier = (jvm_path(p) for p in (new, path, aside))
    files = current.getFileSystem(spark._jsc.hadoopConfiguration())
    had_any = files.exists(current)
    if had_any and not files.rename(current, earlier):
        raise OSError(f"{path} could not be moved aside")
    if not files.rename(complete, current):
        if had_any:
            files.rename(earlier, current)
        raise OSError(f"{path} could not be replaced")
    spark.catalog.refreshByPath(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> None:
    """Write a table in place of the one at ``path``, which stays readable until the new one is complete.

    The new table is written to a folder of its own beside the old one, so a run that fails
    leaves ``path`` as it was.  The old table is moved aside, see :func:`put_in_place`.
    """
    path = path.rstrip("/")
    new = f"{path}.new-{uuid.uuid4().hex}"
    df.write.format(fmt).options(**options).partitionBy(*partition_by).save(new)
    put_in_place(df.sparkSession, new, path)


def replace_model(spark: SparkSession, fitted: PipelineModel, path: str) -> None:
    """Save a model in place of the one at ``path``, as :func:`replace_table` does with tables."""
    path = path.rstrip("/")
    new = f"{path}.new-{uuid.uuid4().hex}"
    fitted.save(new)
    put_in_place(spark, new, path)


def add_rows(df: DataFrame, path: str, column: str) -> None:
    """Add rows to the table at ``path``, partitioned by ``column``, in files of a useful size."""
    df.hint("rebalance", column).write.mode("append").partitionBy(column).parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet", **options) -> dict[str, str]:
    """Write each table to ``out_dir/<name>``, in place of earlier output once it is complete.  CSV
    output gets a header row, and lists in it are JSON text.  Further options go
    to Spark's writer.  Returns the written paths."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        if fmt == "csv":
            lists = {f.name: F.to_json(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}
            df, options = df.withColumns(lists) if lists else df, CSV_OPTIONS | options
        replace_table(df, path, fmt, **options)
        paths[name] = path
    return paths


def export_schedule(schedule: DataFrame, pad_hour: bool = False) -> DataFrame:
    """The schedule as exported for people: place, then date, day, hour as
    '6:00' (or '06:00' with ``pad_hour``), shift, forecast orders and staff."""
    hour = F.format_string("%02d:00" if pad_hour else "%d:00", F.col("hour"))
    names = ("Place",) + SCHEDULE_EXPORT_HEADERS
    cols = [
        F.col("place_id"), F.date_format("date", "yyyy-MM-dd"), F.col("day_name"), hour,
        F.col("shift"), F.col("predicted_orders"), F.col("staff_needed"),
    ]
    return schedule.select(*[c.alias(n) for c, n in zip(cols, names)])


def export_daily(schedule: DataFrame) -> DataFrame:
    """Per place and day: total orders and the staff range, with display headers."""
    daily = schedule.groupBy("place_id", "date").agg(
        F.first("day_name").alias("day_name"),
        F.sum("predicted_orders").cast("long").alias("total"),
        F.min("staff_needed").alias("lo"),
        F.max("staff_needed").alias("hi"),
    )
    names = ("Place",) + DAILY_EXPORT_HEADERS
    cols = [F.col("place_id"), F.date_format("date", "yyyy-MM-dd"), F.col("day_name"), F.col("total"), F.col("lo"), F.col("hi")]
    return daily.select(*[c.alias(n) for c, n in zip(cols, names)])
