"""Declared schemas of the raw platform exports and their readers.

Raw tables are read by a declared schema rather than by inference, so a job
sees the same types whatever rows a file happens to hold.  Each table is one
Parquet (or CSV) path named after the table inside a data folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcast.functions.calendar import day_name
from shiftcast.sources.csv import read_csv_table, read_csv_text

RAW_SCHEMAS: dict[str, str] = {
    "fct_orders": (
        "id BIGINT, place_id BIGINT, user_id BIGINT, created BIGINT, updated BIGINT, "
        "total_amount DOUBLE, status STRING, order_type STRING, campaign_id BIGINT, "
        "promise_time BIGINT, received_at TIMESTAMP, note STRING, customer_name STRING, "
        "customer_mobile_phone STRING"
    ),
    "fct_order_items": (
        "id BIGINT, order_id BIGINT, item_id BIGINT, quantity INT, unit_price DOUBLE, "
        "item_name STRING, options ARRAY<STRING>"
    ),
    "dim_places": (
        "id BIGINT, title STRING, timezone STRING, created BIGINT, updated BIGINT, address STRING, "
        "latitude DOUBLE, longitude DOUBLE, website STRING, status STRING"
    ),
    "dim_users": (
        "id BIGINT, created BIGINT, updated BIGINT, orders BIGINT, email STRING, first_name STRING, "
        "mobile_phone STRING, language STRING"
    ),
    "dim_campaigns": (
        "id BIGINT, place_id BIGINT, type STRING, title STRING, created BIGINT, "
        "start_date_time BIGINT, end_date_time BIGINT, budget DOUBLE"
    ),
    "fct_bonus_codes": (
        "id BIGINT, user_id BIGINT, created BIGINT, updated BIGINT, end_date_time BIGINT, "
        "start_date_time BIGINT, place_id BIGINT, points BIGINT, redemptions BIGINT"
    ),
    "disruption_requests": (
        "scenario_id BIGINT, place_id BIGINT, date DATE, disruption_type STRING, affected_shift STRING, "
        "num_calloffs INT, demand_increase_pct INT, orders_per_staff INT, min_staff INT, max_staff INT, "
        "requested_at TIMESTAMP"
    ),
    "staff_shifts": (
        "id BIGINT, place_id BIGINT, employee_id BIGINT, start_time BIGINT, end_time BIGINT, status STRING, created BIGINT, updated BIGINT"
    ),
    "alert_clicks": (
        "action_id BIGINT, place_id BIGINT, alert_id STRING, action STRING, clicked_at TIMESTAMP"
    ),
}

# The raw catalog the cleaning job processes, in load order.
RAW_CATALOG = (
    "fct_orders",
    "fct_order_items",
    "dim_places",
    "dim_users",
    "dim_campaigns",
    "fct_bonus_codes",
    "disruption_requests",
    "alert_clicks",
)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(RAW_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", declared: bool = True) -> DataFrame:
    """Read one raw table by its declared schema, or by the file's own if there is none or ``declared`` is off."""
    path, schema = table_path(data_dir, name, fmt), RAW_SCHEMAS.get(name) if declared else None
    if fmt == "csv":
        return read_csv_table(spark, path, schema, multi_line=True) if schema else read_csv_text(spark, path, multi_line=True)
    return (spark.read.schema(schema) if schema else spark.read).format(fmt).load(path)


def require_columns(spark: SparkSession, data_dir: str, name: str, columns, fmt: str = "parquet") -> None:
    """Fail if the table's files lack a column; read by the declared schema, it would be null throughout."""
    found = {c.lower() for c in read_table(spark, data_dir, name, fmt, declared=False).columns}
    missing = [c for c in columns if c not in found]
    if missing:
        raise ValueError(f"{table_path(data_dir, name, fmt)} lacks the columns {missing}")


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that a job keeps; without rows if it hasn't been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def load_catalog(
    spark: SparkSession, data_dir: str, names=RAW_CATALOG, fmt: str = "parquet", declared: bool = True
) -> dict[str, DataFrame]:
    """Load the named tables, skipping missing files; fail if none can be read."""
    tables: dict[str, DataFrame] = {}
    for name in names:
        try:
            df = read_table(spark, data_dir, name, fmt, declared)
            df.schema  # resolve now so a missing path surfaces here
        except AnalysisException as err:
            if _is_missing_path(err):
                continue
            raise
        tables[name] = df
    if not tables:
        raise FileNotFoundError(f"none of the tables {list(names)} could be read from {data_dir}")
    return tables


DEMAND_TABLE_SCHEMA = "place_id BIGINT, date DATE, hour INT, weekday STRING, orders BIGINT"


def read_hourly_demand(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an hourly demand table (Parquet partitioned by date, or a headed CSV) with its declared types.

    CSV columns are found by name, whatever their order, and others are ignored; place
    ids may end in '.0'.  Fails if the file lacks one of place_id, date, hour and orders;
    the weekday follows from the date if it isn't there."""
    if fmt == "csv":
        df = read_csv_table(spark, path, DEMAND_TABLE_SCHEMA, multi_line=True, required=("place_id", "date", "hour", "orders"))
        df = df.withColumn("weekday", F.coalesce("weekday", day_name("date")))
    else:
        df = spark.read.schema(DEMAND_TABLE_SCHEMA).parquet(path)
    return df.select("place_id", "date", "hour", "weekday", "orders")
