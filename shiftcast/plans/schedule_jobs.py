"""Forecast, staff and summarize schedules."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions.calendar import with_calendar_features
from shiftcast.functions.staffing import DEFAULT_POLICY, StaffingPolicy, staff_for_orders
from shiftcast.operators import demand as D
from shiftcast.operators import items
from shiftcast.operators import model as M
from shiftcast.operators import rollups as R
from shiftcast.operators import schedule as S
from shiftcast.operators.features import demand_features
from shiftcast.plans import inputs
from shiftcast.plans.model_jobs import train_evaluate_demand_model
from shiftcast.session import ensure_checkpoint_dir, folder_tag, work_path
from shiftcast.sources.sinks import export_daily, export_schedule, replace_table, write_tables
from shiftcast.sources.tables import read_table


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.forecast_grid(inputs.demand(spark, data_dir))


def replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.replay_schedule(spark, data_dir)


def schedule_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.schedule_timeline(inputs.replay_schedule(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_summary(inputs.replay_schedule(spark, data_dir))


def shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.shift_summary(inputs.replay_schedule(spark, data_dir))


def weekday_shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_shift_summary(inputs.replay_schedule(spark, data_dir))


def schedule_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.schedule_kpis(inputs.replay_schedule(spark, data_dir))


def kpis_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    kpis = R.schedule_kpis(inputs.replay_schedule(spark, data_dir))
    return R.kpis_with_history(kpis, D.place_stats(inputs.demand(spark, data_dir)))


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.demand_heatmap(inputs.replay_schedule(spark, data_dir))


def schedule_validation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate the replay schedule and publish it only if every place passes."""
    out_path = out_path or work_path(spark, "published_schedule")
    return S.publish_schedule(inputs.replay_schedule(spark, data_dir), out_path)


def busiest_train_place(spark: SparkSession, data_dir: str):
    """The place with most orders on the train side, ties to the lower id."""
    train = inputs.split(spark, data_dir).where("split = 'train'")
    row = D.top_places(train, 1).first()
    return None if row is None else row["place_id"]


def weekly_staffing_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the earlier 80%, forecast and staff the busiest place's next week;
    write the schedule, its daily summary (tables and display CSVs) and the
    evaluation report."""
    out_dir = out_dir or work_path(spark, "weekly_plan")
    place = busiest_train_place(spark, data_dir)
    demand = inputs.demand(spark, data_dir)
    places = spark.createDataFrame([(place,)], "place_id BIGINT").where(F.col("place_id").isNotNull())
    grid = S.forecast_grid(demand, places=places)
    schedule = S.build_schedule(M.predict_demand(inputs.model(spark, data_dir, "train"), grid))
    sched_path = os.path.join(out_dir, "schedule")
    replace_table(schedule, sched_path)
    written = spark.read.parquet(sched_path).select(*S.SCHEDULE_COLUMNS)
    replace_table(R.daily_summary(written), os.path.join(out_dir, "daily_summary"))
    write_tables({"schedule_csv": export_schedule(written, pad_hour=True), "daily_csv": export_daily(written)}, out_dir, fmt="csv")
    train_evaluate_demand_model(spark, data_dir, os.path.join(out_dir, "evaluation"))
    return written


def forecast_all_places(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Forecast and staff next week for every place with the forest fitted on all
    history; save the model and write the schedule partitioned by date."""
    out_path = out_path or work_path(spark, "forecast_schedule")
    demand = inputs.demand(spark, data_dir)
    schedule = S.build_schedule(M.predict_demand(inputs.model(spark, data_dir, "all"), S.forecast_grid(demand)))
    replace_table(schedule, out_path, partition_by=["date"])
    return spark.read.schema(schedule.schema).parquet(out_path).select(*S.SCHEDULE_COLUMNS)


def schedule_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    saved_model: str | None = None,
    start: dt.date | None = None,
    days: int = 7,
    places: DataFrame | None = None,
    policy: StaffingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Staff ``days`` days from ``start`` for the given places with a forest loaded from
    ``saved_model``, without fitting.  By default the forest is the one that this
    folder's jobs save, the days follow the last demand date and all places are planned."""
    if saved_model is None:
        inputs.model(spark, data_dir, "all")
        saved_model = inputs.model_path(spark, data_dir, "all")
    return S.plan_schedule(PipelineModel.load(saved_model), inputs.demand(spark, data_dir), policy, start, days, places)


def weekly_item_forecast(spark: SparkSession, data_dir: str, schedule_path: str | None = None) -> DataFrame:
    """Next week's units of every item each place has sold, from the schedule that this job writes."""
    schedule = forecast_all_places(spark, data_dir, schedule_path)
    orders = D.current_orders(read_table(spark, data_dir, "fct_orders"), ["place_id", "created"])
    return items.weekly_item_forecast(D.order_slots(orders, keep=("id",)), read_table(spark, data_dir, "fct_order_items"), schedule)


def answer_planning_requests(spark: SparkSession, data_dir: str, saved_model: str | None = None, days: int = 7) -> DataFrame:
    """Hourly staff for every planning request, each with its own place, first day and
    policy, from a saved forest (by default the one that this folder's jobs save).

    Requests without a place or date, or with fewer than one order per staff member, get no answer."""
    if saved_model is None:
        inputs.model(spark, data_dir, "all")
        saved_model = inputs.model_path(spark, data_dir, "all")
    asked = read_table(spark, data_dir, "disruption_requests").where("place_id is not null and date is not null and orders_per_staff >= 1")
    policy = ["orders_per_staff", F.least("min_staff", "max_staff").alias("lo"), F.greatest("min_staff", "max_staff").alias("hi")]
    dates = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date")
    requests = S.spread(asked.select("scenario_id", "place_id", "date", *policy).distinct(), days, "scenario_id")
    slots = requests.select("scenario_id", "place_id", "orders_per_staff", "lo", "hi", dates)
    slots = slots.withColumn("hour", F.explode(F.sequence(*map(F.lit, S.PLANNED_HOURS))))
    forecast = M.predict_demand(PipelineModel.load(saved_model), with_calendar_features(slots))
    staffed = forecast.withColumn("staff_needed", staff_for_orders("predicted_orders", F.col("orders_per_staff"), F.col("lo"), F.col("hi")))
    return S.label_shifts(staffed).select("scenario_id", "place_id", "date", "hour", "day_name", "shift", "predicted_orders", "staff_needed")


def staffing_backtest(spark: SparkSession, data_dir: str, warnings_path: str | None = None, days: int = 7) -> DataFrame:
    """Plan the last ``days`` known days from earlier demand alone and compare the staff with
    what the actual orders required; slots short of staff are written as a table of warnings.
    Without any demand there are no rows."""
    actual = inputs.replay_schedule(spark, data_dir).withColumnsRenamed({"predicted_orders": "actual_orders", "staff_needed": "required_staff"})
    demand = inputs.demand(spark, data_dir)
    last = S.last_demand_date(demand) or dt.date(1970, 1, 8)
    start = last - dt.timedelta(days=days - 1)
    fitted = M.fit_demand_model(demand_features(demand.where(F.col("date") < F.lit(start))))
    planned = S.build_schedule(M.predict_demand(fitted, S.forecast_grid(demand, start, days))).withColumnRenamed("staff_needed", "planned_staff")
    slot, gap = ["place_id", "date", "hour"], F.col("required_staff") - F.col("planned_staff")
    compared = actual.join(planned.select(*slot, "predicted_orders", "planned_staff"), slot).select(
        *slot, "day_name", "shift", "actual_orders", "required_staff", "predicted_orders", "planned_staff",
        F.greatest(gap, F.lit(0)).alias("shortage"), F.greatest(-gap, F.lit(0)).alias("surplus"),
    )
    ensure_checkpoint_dir(spark)
    compared = compared.checkpoint()
    replace_table(compared.where("shortage > 0"), warnings_path or work_path(spark, "understaffing_warnings", folder_tag(data_dir)))
    return compared
