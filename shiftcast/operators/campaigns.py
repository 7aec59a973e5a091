"""How campaigns changed the orders of their places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions.epoch import EPOCH_MAX_SECONDS, utc_date_of_seconds
from shiftcast.functions.text import clean_text


def _running_totals(demand: DataFrame, last_day: Column) -> DataFrame:
    """Orders of each place up to every day from its first one to ``last_day``: ``_place``, ``_day``, ``_total``."""
    by_day = Window.partitionBy("_place").orderBy("date")
    daily = demand.groupBy(F.col("place_id").alias("_place"), "date").agg(F.sum("orders").alias("orders"))
    totals = daily.select(
        "_place",
        "date",
        F.sum("orders").over(by_day).alias("_total"),
        F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), last_day).alias("_until"),
    )
    return totals.select("_place", "_total", F.explode(F.sequence("date", "_until")).alias("_day"))


def campaign_demand_uplift(demand: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each campaign's orders against those of the same weekdays just before it.

    The earlier period is the campaign's own, moved back by the fewest whole weeks
    that put all of it before the first day.  ``uplift_pct`` is null without earlier
    orders, and where a period reaches outside the days that ``demand`` covers.
    Campaigns without a place or with times that make no period are left out;
    repeated rows count once.

    A period's orders are the difference of two running totals of its place, so a
    campaign meets four days of demand however long it lasts.
    """
    first_known, last_known = demand.agg(F.min("date"), F.max("date")).first()
    timed = F.col("start_date_time").between(0, EPOCH_MAX_SECONDS) & F.col("end_date_time").between(0, EPOCH_MAX_SECONDS)
    periods = (
        campaigns.where(F.col("place_id").isNotNull() & timed)
        .select(
            F.col("id").alias("campaign_id"), "place_id", clean_text(F.col("type")).alias("type"),
            utc_date_of_seconds(F.col("start_date_time")).alias("first_date"), utc_date_of_seconds(F.col("end_date_time")).alias("last_date"),
        )
        .where("last_date >= first_date")
        .distinct()
        .withColumn("days", F.datediff("last_date", "first_date") + 1)
        .withColumn("back", (7 * F.ceil(F.col("days") / 7)).cast("int"))
    )
    totals = _running_totals(demand, F.lit(last_known).cast("date"))

    def edges(back) -> list[Column]:
        """The period's last day and the day before its first, with the signs of their totals."""
        ends = (F.col("last_date"), 1), (F.date_sub("first_date", 1), -1)
        return [F.struct(F.least(F.date_sub(day, back), F.lit(last_known)).alias("_edge"), F.lit(sign).alias("_sign"), (back > 0).alias("_earlier")) for day, sign in ends]

    signed = F.col("_sign") * F.col("_total")
    total = lambda earlier: F.coalesce(F.sum(F.when(F.col("_earlier") == earlier, signed)), F.lit(0)).cast("long")
    known = (F.date_sub("first_date", F.col("back")) >= F.lit(first_known)) & (F.col("last_date") <= F.lit(last_known))
    return (
        periods.select("*", F.inline(F.array(*edges(F.lit(0)), *edges(F.col("back")))))
        .join(totals, (F.col("place_id") == F.col("_place")) & (F.col("_edge") == F.col("_day")), "left")
        .groupBy(*periods.columns)
        .agg(total(False).alias("orders_during"), total(True).alias("orders_before"))
        .withColumn("uplift_pct", F.when(known & (F.col("orders_before") > 0), 100 * (F.try_divide("orders_during", "orders_before") - 1)))
        .drop("back")
    )
