"""Model features and the chronological train/test split."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions.calendar import with_calendar_features


def demand_features(demand: DataFrame) -> DataFrame:
    """Add day_of_week, day_of_month, month, ISO week_of_year and the weekend,
    lunch and dinner flags to every demand row."""
    return with_calendar_features(demand)


#: Accuracy of the sketch that brackets the cut: the bracket holds some thousandths of a day's rows.
SKETCH_SIZE = 4000
SKETCH_ERROR = 0.002


def _place_bracket(on_date: DataFrame, wanted: int, rows: int, error: float) -> tuple[int, int]:
    """Place ids between which row ``wanted`` of ``rows`` most likely lies, in order of place, from a sketch of their ranks."""
    sketch = on_date.agg(F.expr(f"kll_sketch_agg_bigint(place_id, {SKETCH_SIZE})").alias("sketch"))
    ranks = [min(1.0, max(0.0, wanted / rows + sign * error)) for sign in (-1, 1)]
    return tuple(sketch.select(*[F.expr(f"kll_sketch_get_quantile_bigint(sketch, {rank}D)") for rank in ranks]).first())


def _row_in_bracket(on_date: DataFrame, wanted: int, low: int, high: int):
    """The (place_id, hour) of row ``wanted`` in order of both, or None if it lies outside the bracket.

    Rows below the bracket are only counted, together; those inside are counted per slot.
    """
    inside = F.col("place_id") >= low
    slots = on_date.where(F.col("place_id") <= high).groupBy(F.when(inside, F.struct("place_id", "hour")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy(F.col("slot").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    row = slots.withColumn("so_far", so_far).where(F.col("so_far") >= wanted).orderBy("so_far").first()
    return None if row is None else row["slot"]


def train_cutoff(demand: DataFrame, train_share: float):
    """The (date, place_id, hour) key of the last training row, or None if there is none.

    Rows are ordered by date, place_id, hour.  Instead of a global sort, counts per date
    give the cut's date, a sketch of that day's place ids brackets the cut, and only the
    slots inside the bracket are counted: three scans.  Should the sketch have missed the
    cut, which is rare, the bracket is widened until it holds it, so the cut is exact.
    """
    per_date = sorted(demand.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect())
    wanted = math.floor(sum(row["n"] for row in per_date) * train_share)
    if wanted <= 0:
        return None
    for cut_date, rows in per_date:
        if wanted <= rows:
            break
        wanted -= rows
    on_date = demand.where(F.col("date") == F.lit(cut_date))
    error, slot = SKETCH_ERROR, None
    while slot is None:
        slot = _row_in_bracket(on_date, wanted, *_place_bracket(on_date, wanted, rows, error))
        error *= 8
    return cut_date, slot["place_id"], slot["hour"]


def _not_after(cut) -> Column:
    d, p, h = F.col("date"), F.col("place_id"), F.col("hour")
    cd, cp, ch = F.lit(cut[0]), F.lit(cut[1]), F.lit(cut[2])
    return (d < cd) | ((d == cd) & ((p < cp) | ((p == cp) & (h <= ch))))


def chronological_split(demand: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Label the first floor(n * (1 - test_size)) rows by (date, place_id, hour)
    'train' and the rest 'test'.  The cut is by row count, so one date may fall
    on both sides; the count is exact for any partitioning."""
    cut = train_cutoff(demand, 1 - test_size)
    split = F.lit("test") if cut is None else F.when(_not_after(cut), "train").otherwise("test")
    return demand.withColumn("split", split)


def split_summary(split_df: DataFrame) -> DataFrame:
    """Rows, share, first and last date on each side of the split."""
    sides = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    # The window spans the two side rows only.
    total = F.sum("rows").over(Window.partitionBy())
    return sides.select("split", "rows", (F.col("rows") / total).alias("share"), "first_date", "last_date")
