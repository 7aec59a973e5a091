"""The nightly planning run: ingest, refresh demand, refit, forecast, staff, alert, write."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.operators import alerts as A
from shiftcast.operators import catalog
from shiftcast.operators import model as M
from shiftcast.operators import rollups as R
from shiftcast.operators import schedule as S
from shiftcast.operators.demand import read_demand, write_demand
from shiftcast.operators.features import demand_features
from shiftcast.session import ensure_checkpoint_dir, work_path
from shiftcast.sources.sinks import replace_model, replace_table
from shiftcast.sources.tables import load_catalog
from shiftcast.streaming.order_state import OrderStateStore

# Tables cleaned in full each night.  Orders are not among them: their cleaned
# current state is kept incrementally by the order state store.
NIGHTLY_TABLES = ("fct_order_items", "dim_places", "dim_users", "dim_campaigns", "fct_bonus_codes")


def nightly_planning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One nightly run over the raw folder; returns one row per table written.

    1. Clean the other raw tables and write them with their audit.
    2. Merge orders that arrived since the last run into the cleaned order
       state (see :class:`OrderStateStore`) and write the hourly demand that
       follows from it.
    3. Refit the shared forest on all demand and save it.
    4. Forecast and staff next week for every place; write the schedule if it is
       valid, else fail and leave the earlier one.
    5. Write the daily summary and the ranked alert feed.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or work_path(spark, "nightly")
    written: list[tuple[str, str]] = []

    tables = load_catalog(spark, data_dir, NIGHTLY_TABLES)
    # Fails early, before any table is written, if the orders cannot be read.
    orders = load_catalog(spark, data_dir, ("fct_orders",))["fct_orders"]

    def clean_catalog() -> list[tuple[str, str]]:
        audit = catalog.per_table(lambda n, df: catalog.clean_and_write(spark, n, df, os.path.join(out_dir, "cleaned", n)), tables)
        audit_path = os.path.join(out_dir, "cleaned", "_audit")
        replace_table(spark.createDataFrame(audit, catalog.AUDIT_SCHEMA).coalesce(1), audit_path)
        return [(f"cleaned/{n}", os.path.join(out_dir, "cleaned", n)) for n in tables] + [("cleaned/_audit", audit_path)]

    # Cleaning the other tables and merging the new orders are independent, so
    # their Spark jobs share the cluster; the forecast waits for both.
    with ThreadPoolExecutor(max_workers=1) as pool:
        cleaning = pool.submit(clean_catalog)
        store = OrderStateStore(spark, os.path.join(out_dir, "order_state"))
        newest = orders.agg(F.max("received_at")).first()[0]
        if newest is not None:
            store.run_incremental(orders, newest)
        written += cleaning.result()
    demand_path = os.path.join(out_dir, "hourly_demand")
    write_demand(store.demand(), demand_path)
    demand = read_demand(spark, demand_path)
    written += [("current_orders", store.path), ("hourly_demand", demand_path)]

    fitted = M.fit_demand_model(demand_features(demand))
    model_path = os.path.join(out_dir, "model")
    replace_model(spark, fitted, model_path)

    schedule = S.build_schedule(M.predict_demand(fitted, S.forecast_grid(demand)))
    schedule_path = os.path.join(out_dir, "schedule")
    S.publish_schedule(schedule, schedule_path).unpersist()
    written.append(("schedule", schedule_path))
    schedule = spark.read.schema(schedule.schema).parquet(schedule_path).select(*S.SCHEDULE_COLUMNS)

    daily_path = os.path.join(out_dir, "daily_summary")
    replace_table(R.daily_summary(schedule), daily_path)
    written.append(("daily_summary", daily_path))
    alerts_path = os.path.join(out_dir, "alert_feed")
    replace_table(A.alert_feed(A.daily_profile(schedule)), alerts_path)
    written.append(("alert_feed", alerts_path))

    counts = {"hourly_demand": demand.count(), "current_orders": store.state().count()}
    rows = [(name, path, counts[name] if name in counts else spark.read.parquet(path).count()) for name, path in written]
    rows.append(("model", model_path, len(M.forest_of(fitted).trees)))
    return spark.createDataFrame(rows, "output STRING, path STRING, rows BIGINT")
