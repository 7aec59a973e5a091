"""Menu item rankings from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions.text import strip_unicode
from shiftcast.session import ensure_checkpoint_dir


#: Order lines that one task joins and sums, on average at most.
LINES_PER_TASK = 1_000_000


def _unique_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Lines that count, each once: ``id``, ``order_id``, ``item_id``, ``quantity`` and any further ``columns``.

    Copies of a line have its order too, so they meet among the order's lines, where the
    join needs them anyway.  Looking for copies where the lines are read would hold all
    lines of a task in memory, since hardly any has one.  The number of tasks follows from
    the lines: what a task holds in memory is several times what its files take.
    """
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))
    kept = lines.where((F.col("quantity") > 0) & F.col("item_id").isNotNull()).select("id", "order_id", "item_id", "quantity", *columns)
    return kept.repartition(tasks, "order_id").dropDuplicates(["order_id", "id"])


def weekly_item_forecast(order_places: DataFrame, lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Units of every item that each place can expect to sell in the schedule's days.

    ``order_places`` and ``lines`` are those of :func:`most_ordered_items`.  An item keeps
    its share: units sold per order of the place, times the place's forecast orders.
    """
    placed = _unique_lines(lines).join(order_places.select(F.col("id").alias("order_id"), "place_id"), "order_id")
    sold = placed.groupBy("place_id", "item_id").agg(F.sum("quantity").cast("long").alias("units_sold"))
    orders = order_places.groupBy("place_id").agg(F.count(F.lit(1)).alias("orders"))
    expected = schedule.groupBy("place_id").agg(F.sum("predicted_orders").alias("expected_orders"))
    each = F.col("units_sold") / F.col("orders")
    return sold.join(orders.join(expected, "place_id"), "place_id").select(
        "place_id", "item_id", "units_sold", each.alias("units_per_order"), (each * F.col("expected_orders")).alias("expected_units")
    )


def most_ordered_items(order_places: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` items of each place by units sold.

    ``order_places`` holds the counted orders (``id``, ``place_id``); ``lines`` the
    raw order lines, where rows with the same line id are exact copies.  Copies
    count once; lines with null or non-positive quantity are ignored.  Items
    rank by units, then distinct orders (both descending), then the lower item
    id.  The name is the item's most frequent trimmed name over those lines,
    ties to the smallest.

    An order's lines are brought together once: copies are dropped, places joined
    and the order's items summed there without another shuffle.  What
    is then left, one row per place, item and name, is checkpointed and feeds
    both the ranking and the names; the top-k window runs over one row per item.
    """
    named = _unique_lines(lines, "item_name").withColumn("item_name", strip_unicode(F.col("item_name")))
    placed = named.join(order_places.select(F.col("id").alias("order_id"), "place_id"), "order_id", "inner")
    in_order = placed.groupBy("order_id", "place_id", "item_id", "item_name").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    # An order that has an item under several names counts at the first of them.
    names_in_order = Window.partitionBy("order_id", "place_id", "item_id").orderBy("item_name")
    in_order = in_order.withColumn("orders", (F.row_number().over(names_in_order) == 1).cast("long"))
    per_name = in_order.groupBy("place_id", "item_id", "item_name").agg(*[F.sum(c).alias(c) for c in ("units", "orders", "lines")])
    ensure_checkpoint_dir(per_name.sparkSession)
    per_name = per_name.checkpoint(eager=True)
    per_item = per_name.groupBy("place_id", "item_id").agg(F.sum("units").cast("long").alias("units"), F.sum("orders").alias("orders"))
    names = (
        per_name.groupBy("item_id", "item_name")
        .agg(F.sum("lines").alias("_n"))
        .groupBy("item_id")
        .agg(F.min(F.struct(-F.col("_n"), F.col("item_name"))).alias("_best"))
        .select("item_id", F.col("_best.item_name").alias("item_name"))
    )
    w = Window.partitionBy("place_id").orderBy(F.desc("units"), F.desc("orders"), F.asc("item_id"))
    top = per_item.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(names, "item_id", "left").select("place_id", "rank", "item_id", "item_name", "units", "orders")
