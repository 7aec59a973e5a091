"""Order lines are shared out among tasks by their number."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftcast.operators import items


def test_more_lines_take_more_tasks_and_copies_count_once(spark, monkeypatch):
    monkeypatch.setattr(items, "LINES_PER_TASK", 20)
    lines = spark.range(300).selectExpr("id", "id div 3 as order_id", "id % 3 as item_id", "2 as quantity", "' Soup ' as item_name")
    unique = items._unique_lines(lines.union(lines), "item_name")
    assert unique.rdd.getNumPartitions() == 30
    assert unique.count() == 300
    assert unique.select("order_id", F.spark_partition_id()).distinct().count() == 100
    orders = spark.range(100).selectExpr("id", "id % 2 as place_id")
    top = items.most_ordered_items(orders, lines.union(lines)).orderBy("place_id", "rank").collect()
    assert [tuple(row) for row in top] == [(place, item + 1, item, "Soup", 100, 50) for place in (0, 1) for item in range(3)]
