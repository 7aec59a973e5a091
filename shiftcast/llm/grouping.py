"""Helpers that number rows, find connected groups and walk sorted groups without
putting a whole group into one task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.session import ensure_checkpoint_dir

ROWS_PER_BUCKET = 50_000


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps and lost executors reread them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hash_bucket(rows: int, *columns) -> F.Column:
    """A bucket number that spreads ``rows`` rows evenly, about ``ROWS_PER_BUCKET`` to a bucket."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 + rows // ROWS_PER_BUCKET)).cast("int")


def with_positions(rows: DataFrame, group: list[str], buckets: list[str], order: list, name: str = "position") -> DataFrame:
    """Number the rows of each group from 0 without gaps, ordered by ``buckets``, then by ``order``.

    Rows are sorted only within a (group, bucket); the buckets' starts are running
    totals of their counts.  A group with a third of all rows is thus numbered by as
    many tasks as it has buckets.  Nulls form a group of their own: the keys travel as
    one struct, whose null fields compare as equal.
    """
    keyed = rows.withColumn("_key", F.struct(*group, *buckets))
    before = Window.partitionBy(*[f"_start_key.{c}" for c in group]).orderBy(*[f"_start_key.{c}" for c in buckets])
    starts = (
        keyed.groupBy(F.col("_key").alias("_start_key"))
        .agg(F.count(F.lit(1)).alias("_count"))
        .withColumn("_start", F.sum("_count").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_count"))
    )
    ranked = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("_key").orderBy(*order)) - 1)
    joined = ranked.join(starts.drop("_count"), F.col("_key") == F.col("_start_key"))
    return joined.withColumn(name, F.col("_start") + F.col("_rank")).drop("_key", "_start_key", "_start", "_rank")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``links(a, b)`` gives ``(node, root)``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then itself and its smaller neighbours at their
    smallest.  Both are an aggregate and a join on the node, so hubs are reduced
    before the shuffle and skewed joins can be split.  The number of steps grows with
    the logarithm of the longest chain.  Nodes without links are not listed.
    """
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = _fingerprint(stars)
    while state[0]:
        both = stars.select(F.col("node").alias("n"), F.col("root").alias("m")).union(stars.select("root", "node"))
        lowest = both.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("low"))
        large = both.where("m > n").join(lowest, "n").select(F.col("m").alias("n"), F.col("low").alias("m")).distinct()
        lowest = large.groupBy("n").agg(F.min("m").alias("low"))
        small = large.join(lowest, "n").select(F.explode(F.array("n", "m")).alias("node"), F.col("low").alias("root"))
        stars = saved(small.where("node <> root").distinct())
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that no run of equal keys is split."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and last != keys[0]):
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)] if cut else held)
            held = []
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of every run of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return starts, np.diff(np.append(starts, len(keys)))


def pairs_within(starts: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row indices of all pairs inside the groups of 2 to ``most`` rows."""
    left, right = [], []
    for apart in range(1, most):
        for first in range(most - apart):
            at = starts[(sizes > first + apart) & (sizes <= most)] + first
            left.append(at)
            right.append(at + apart)
    return np.concatenate(left), np.concatenate(right)


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``count`` items exactly as all their links would, at most one per item.

    ``near(i, rest)`` tells which of ``rest`` are linked to ``i``.  An item that has
    been reached is never compared as a target again, so dense groups cost little
    more than one pass.
    """
    rest, reached, left, right = np.arange(count), [], [], []
    while len(rest):
        if reached:
            i = reached.pop()
        else:
            i, rest = int(rest[0]), rest[1:]
        hit = near(i, rest)
        if hit.any():
            found = rest[hit]
            left.append(np.full(len(found), i))
            right.append(found)
            reached.extend(found.tolist())
            rest = rest[~hit]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])
