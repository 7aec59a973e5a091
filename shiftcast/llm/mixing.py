"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.grouping import hash_bucket, saved, with_positions

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2
#: Expected copies are counted in units of 2^-20, so that running totals are exact.
UNIT_BITS = 20


def word_count(text) -> F.Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """Share ``budget`` times all sizes among the sources of ``sizes(source, source_size)`` by weight.

    Sources in code point order, null last, take the weights in turn.  A target stops
    at ``most`` times its source's size and the rest is shared anew, which comes to one
    level for all: target = min(level * weight, most * size).  In order of size per
    weight, the sources up to some point are full; each row's level is what the others
    would get if exactly the rows before it were full, and the first level that its own
    row can take is the right one.  Works on one row per source.
    """
    order, everything = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()), Window.partitionBy(F.lit(0))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        sizes.withColumn("weight", F.element_at(turn, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int") + 1))
        .withColumn("cap", most * F.col("source_size").cast("double"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    fullest = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    so_far = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0))
    rest = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / rest).withColumn("level", F.when(F.col("level") <= F.col("full_at"), F.col("level")))
    level = F.min_by("level", F.when(F.col("level").isNotNull(), F.col("full_at"))).over(everything)
    return rows.select("source", "source_size", F.coalesce(F.least(level * F.col("weight"), "cap"), "cap").alias("target"))


def with_copies(rows: DataFrame, count: int, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add to ``rows(doc_id, source, size, ...)`` how many ``copies`` of each the mix takes.

    Every document of a source expects target / size copies.  Documents are lined up
    by size class, so that each class gets its share; with one random offset per source,
    a document is taken once for each whole number that the running total of expected
    copies crosses at it.  Also adds ``source_size`` and ``target``.
    """
    lined_up = rows.withColumn("_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int")).withColumn(
        "_bucket", hash_bucket(count, "doc_id", "size")
    )
    # Maps can't be hashed, so whole documents, which may hold some, don't break ties.
    plain = [name for name, kind in rows.dtypes if not kind.startswith(("struct", "map"))]
    placed = with_positions(lined_up, ["source"], ["_class", "_bucket"], ["size", F.xxhash64("doc_id"), F.xxhash64(*plain)], "_place")
    unit = 1 << UNIT_BITS
    targets = targets.select(
        F.struct("source").alias("_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(unit * F.col("target") / F.col("source_size"))).otherwise(0).alias("_rate"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(unit)).alias("_offset"),
    )
    total = F.col("_place") * F.col("_rate") + F.col("_offset")
    copies = F.shiftright(total + F.col("_rate"), UNIT_BITS) - F.shiftright(total, UNIT_BITS)
    mixed = placed.join(targets, F.struct(placed["source"]) == targets["_source"]).withColumn("copies", copies)
    return mixed.drop("_class", "_bucket", "_place", "_source", "_rate", "_offset")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """What the mix takes of each document: one row per input row with ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` (both of its source), ``copies`` and ``taken`` words.

    No document is taken more than ``most`` times.  Documents without words count
    nothing towards a target and are taken like others of their source.  A source whose
    documents are all empty takes none.  Reruns give the same result.
    """
    rows = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    return with_copies(rows, rows.count(), targets).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with the columns of ``docs``."""
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_text"))
    totals = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")))
    count = totals.agg(F.sum("rows")).first()[0] or 0
    mixed = with_copies(sized, count, source_targets(totals.drop("rows"), weights, budget, most))
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
