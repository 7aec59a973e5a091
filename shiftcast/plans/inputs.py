"""Inputs shared by the jobs: raw tables, the demand table, schedules and models.

Intermediate tables that several actions read (demand, the split) are cut
from their lineage with a reliable checkpoint in the shared folder, so later
actions and lost executors do not re-run the order de-duplication.  Within
one application the handles are memoized per input folder.
"""

from __future__ import annotations

import threading

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators.demand import hourly_demand_from_raw, read_demand
from shiftcast.operators.features import chronological_split, demand_features
from shiftcast.operators.model import DEFAULT_FOREST, ForestSettings, fit_demand_model
from shiftcast.operators.schedule import build_schedule, replay_forecast
from shiftcast.session import ensure_checkpoint_dir, folder_tag, work_path
from shiftcast.sources.sinks import replace_model
from shiftcast.sources.tables import read_table, table_path

#: An hourly demand history that a data folder may hold in place of orders.
DEMAND_TABLE = "hourly_demand"

_lock = threading.RLock()
_memo: dict = {}


def _signature(spark: SparkSession, data_dir: str, names=("fct_orders",)) -> tuple | None:
    """When the tables' files last changed, how many there are and how long they are, as
    Spark's file system tells for any path; None if it can't."""
    sig = []
    for n in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, n))
        try:
            files = path.getFileSystem(spark._jsc.hadoopConfiguration())
            summary = files.getContentSummary(path)
            changed = max([files.getFileStatus(path).getModificationTime(), *(s.getModificationTime() for s in files.listStatus(path))])
        except Py4JJavaError:
            return None
        sig.append((str(path), changed, summary.getLength(), summary.getFileCount()))
    return tuple(sig)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return _signature(spark, data_dir, (name,)) is not None


def _memoized(spark: SparkSession, kind: str, data_dir: str, build):
    """What ``build`` gives, built once per application and state of the input files; inputs that can't be told apart are built anew."""
    signature = _signature(spark, data_dir) or _signature(spark, data_dir, (DEMAND_TABLE,))
    if signature is None:
        return build()
    key = (spark.sparkContext.applicationId, kind, signature)
    with _lock:
        if key not in _memo:
            _memo[key] = build()
        return _memo[key]


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand of the folder's orders, or the history kept there if it has none, checkpointed once per application."""

    def build():
        ensure_checkpoint_dir(spark)
        if not has_table(spark, data_dir, "fct_orders") and has_table(spark, data_dir, DEMAND_TABLE):
            return read_demand(spark, table_path(data_dir, DEMAND_TABLE)).checkpoint(eager=True)
        return hourly_demand_from_raw(raw(spark, data_dir, "fct_orders")).checkpoint(eager=True)

    return _memoized(spark, "demand", data_dir, build)


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand with its chronological train/test label, checkpointed."""

    def build():
        ensure_checkpoint_dir(spark)
        return chronological_split(demand(spark, data_dir)).checkpoint(eager=True)

    return _memoized(spark, "split", data_dir, build)


def replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last seven days of demand replayed and staffed by the default policy."""

    def build():
        return build_schedule(replay_forecast(demand(spark, data_dir))).cache()

    return _memoized(spark, "replay_schedule", data_dir, build)


def model_path(spark: SparkSession, data_dir: str, side: str) -> str:
    """Where :func:`model` saves the folder's forest."""
    return work_path(spark, "models", folder_tag(data_dir), f"demand_forest_{side}")


def model(spark: SparkSession, data_dir: str, side: str = "train", settings: ForestSettings = DEFAULT_FOREST) -> PipelineModel:
    """The forest fitted on the train side of the split (``side='train'``) or on all
    demand (``side='all'``); saved under the output folder for later runs."""

    def build():
        if side == "train":
            rows = split(spark, data_dir).where("split = 'train'").drop("split")
        elif side == "all":
            rows = demand(spark, data_dir)
        else:
            raise ValueError(f"unknown side {side!r}")
        fitted = fit_demand_model(demand_features(rows), settings)
        replace_model(spark, fitted, model_path(spark, data_dir, side))
        return fitted

    return _memoized(spark, f"model_{side}_{settings}", data_dir, build)
