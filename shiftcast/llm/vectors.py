"""Near-duplicate vectors by Euclidean p-stable hashing, with exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.grouping import connected, group_bounds, pairs_within, saved, spanning_links, whole_groups

LEAST_COSINE = 0.93
TABLES = 28
PROJECTIONS = 12
CELL_WIDTH = 2.0
BLOCK = 1024
SMALL_GROUP = 6


def usable(vector) -> F.Column:
    """Whether a vector is not null and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hashed(tables: int, projections: int, width: float, seed: int):
    """Adds to each vector one 64-bit bucket number per table, of its label, length and quantised projections."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                random = np.random.default_rng([seed, size])
                lines = random.normal(size=(size, tables * projections))
                shifts = random.uniform(0, width, tables * projections)
                odd = random.integers(1 << 62, size=(projections + 2, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
                cells = np.floor((unit(matrix(part.column("vector"))) @ lines + shifts) / width).astype(np.int64)
                cells = cells.reshape(-1, tables, projections).view(np.uint64)
                keys = (cells @ odd[:projections])[:, :, 0] + np.arange(tables, dtype=np.uint64) * odd[-2]
                keys += part.column("label").to_numpy().astype(np.int64).view(np.uint64)[:, None] * odd[-1]
                keys = (keys ^ (keys >> np.uint64(29))) * odd[0]
                codes = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * tables, keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("copies"), part.column("vector"), codes], ["node", "copies", "vector", "codes"])

    return of


def _checked(least: float):
    """Finds the linked pairs of each group of vectors that share a bucket.

    Rows out: (a, b, 0) connect the group's linked vectors; (a, null, n) count n linked
    vectors, copies included.  A pair is counted in the first table that holds both.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            starts, sizes = group_bounds(table.column("part").to_numpy())
            nodes, copies, at, block = (table.column(c).to_numpy() for c in ("node", "copies", "table", "block"))
            codes = matrix_of_codes(table.column("codes"))
            vectors = unit(matrix(table.column("vector")))
            links, counts = [], []

            def count(a: np.ndarray, b: np.ndarray) -> None:
                first = ~((codes[a] == codes[b]) & (np.arange(codes.shape[1]) < at[a][:, None])).any(axis=1)
                a, b = a[first], b[first]
                counts.extend([(nodes[a], copies[b]), (nodes[b], copies[a])])

            a, b = pairs_within(starts, sizes, SMALL_GROUP)
            close = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least) & ((block[a] < 0) | (block[a] != block[b]))
            links.append((nodes[a[close]], nodes[b[close]]))
            count(a[close], b[close])
            for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
                own = slice(start, start + size)
                near = vectors[own] @ vectors[own].T >= least
                near &= (block[own, None] < 0) | (block[own, None] != block[None, own])
                np.fill_diagonal(near, False)
                if near.any():
                    i, j = spanning_links(size, lambda i, rest: near[i, rest])
                    links.append((nodes[start + i], nodes[start + j]))
                    for first in range(0, size, 128):
                        i, j = np.nonzero(np.triu(near[first : first + 128], first + 1))
                        count(start + first + i, start + j)
            a, b = (np.concatenate(x) for x in zip(*links))
            counted, each = (np.concatenate(x) for x in zip(*counts))
            to, where = np.unique(counted, return_inverse=True)
            total = np.bincount(where, each, minlength=len(to)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros(len(a), np.int64))], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(to), pa.nulls(len(to), pa.int64()), pa.array(total)], ["a", "b", "n"])

    return of


def matrix_of_codes(lists: pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def near_vectors(
    rows: DataFrame,
    least: float = LEAST_COSINE,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    width: float = CELL_WIDTH,
    seed: int = 11,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    One row per row of ``rows(vec_id, embedding, label)``: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest vec_id reachable)
    and ``kept`` (the vector stands for its component).

    Unit vectors fall into one bucket per table by quantised random projections;
    vectors that share a bucket are compared exactly.  With the default parameters a
    pair at cosine 0.93 shares a bucket with probability 0.98, a closer one more likely.
    Equal vectors are searched as one and count as often as they occur.  Buckets of more
    than ``BLOCK`` vectors are compared block against block in tasks of their own.

    Vectors with a null label, null, zero or empty vectors, and those with null or
    non-finite components are linked with nothing, as are vectors of different lengths.
    """
    fit = F.col("label").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    grouped = rows.where(fit).groupBy("label", F.col("embedding").alias("vector"))
    kind = rows.schema["embedding"].dataType.simpleString()
    nodes = saved(
        grouped.agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")).withColumn("node", F.monotonically_increasing_id())
    )
    schema = f"node long, copies long, vector {kind}, codes array<long>"
    coded = saved(nodes.select(F.col("label").cast("long"), "vector", "copies", "node").mapInArrow(_hashed(tables, projections, width, seed), schema))
    keys = coded.select("node", F.posexplode("codes").alias("table", "key"))
    shared = keys.groupBy(F.col("key").alias("_key"), F.col("table").alias("_table")).agg(F.count(F.lit(1)).alias("_count")).where("_count > 1")
    blocks = F.ceil(F.col("_count") / BLOCK).cast("int")
    own = F.when(blocks > 1, F.pmod(F.xxhash64("node"), blocks)).otherwise(0).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    met = keys.join(shared, (F.col("key") == F.col("_key")) & (F.col("table") == F.col("_table"))).select("node", "table", "key", own.alias("own"), other.alias("other"))
    met = met.select(
        F.col("node").alias("_node"),
        "table",
        F.xxhash64("key", "table", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("block"),
    )
    candidates = met.join(coded, F.col("_node") == F.col("node")).drop("_node")
    found = saved(candidates.repartition("part").sortWithinPartitions("part").mapInArrow(_checked(least), "a long, b long, n long"))
    roots = connected(found.where("b is not null").select("a", "b"))
    linked = found.where("b is null").groupBy(F.col("a").alias("_linked")).agg(F.sum("n").alias("others"))
    members = (
        nodes.join(linked, F.col("node") == F.col("_linked"), "left")
        .join(roots.withColumnRenamed("node", "_rooted"), F.col("node") == F.col("_rooted"), "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = members.groupBy(F.col("root").alias("_root")).agg(F.min("first_id").alias("component"))
    members = members.join(lowest, F.col("root") == F.col("_root")).select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), "component"
    )
    same = (rows["label"] == members["_label"]) & (rows["embedding"] == members["_vector"])
    component = F.coalesce(members["component"], rows["vec_id"])
    return rows.join(members, same, "left").select(
        rows["vec_id"],
        F.coalesce(members["links"], F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        rows["vec_id"].eqNullSafe(component).alias("kept"),
    )
