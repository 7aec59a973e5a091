"""Exact search for the rows with the largest inner products, as a join of Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.grouping import saved
from shiftcast.llm.vectors import usable

#: Pivots grow with the square root of the rows, up to a number that every task can hold.
PIVOTS_PER_ROOT = 4
MOST_PIVOTS = 4096
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000
#: Beyond this, products of doubles are no longer exact whole numbers.
EXACT = float(1 << 53)


def whole_numbers(vector, scale: int) -> F.Column:
    """Each component x as floor(scale * x), in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))


def stacked(vectors: Iterable, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(list(vectors))
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit 64 bits."""
    if np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0) < EXACT:
        return (queries @ rows.T).astype(np.int64)
    exact = np.array([[int(x) for x in q] for q in queries], object) @ np.array([[int(x) for x in r] for r in rows], object).T
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _cells(pivots: np.ndarray):
    """Adds the nearest pivot, the distance to it and the vector's length."""

    def of(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = stacked(part["vector"], pivots.shape[1])
            apart = np.sqrt(np.maximum(0, (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T))
            cell = apart.argmin(axis=1)
            exact = np.linalg.norm(rows - pivots[cell], axis=1)
            yield part.assign(cell=cell.astype(np.int32), apart=exact)

    return of


def _floors(ids: np.ndarray, sample: np.ndarray, k: int):
    """Adds to each query a score that its k best rows reach: the k-th best among the sampled rows."""

    def of(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            queries = stacked(part["vector"], sample.shape[1])
            scores = np.where(part["query_id"].to_numpy()[:, None] == ids, -np.inf, queries @ sample.T)
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(part), -np.inf)
            yield part.assign(floor=floor - 1e-9 * np.abs(np.where(np.isfinite(floor), floor, 0)) - 1e-6)

    return of


def _least_distances(queries: np.ndarray, floors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """How far from each pivot a row must lie at least for each query to want it.

    A row at distance d from pivot p scores at most q.p + |q| d.
    """
    lengths, middle = np.linalg.norm(queries, axis=1)[:, None], queries @ pivots.T
    with np.errstate(divide="ignore", invalid="ignore"):
        least = (floors[:, None] - middle - 1e-9 * np.abs(middle)) / lengths
    return np.where(lengths > 0, least, np.where(floors[:, None] <= 0, -np.inf, np.inf)) * (1 - 1e-12) - 1e-9


def _wanted(pivots: np.ndarray):
    """For each pivot the least distance from which on any query wants its rows."""

    def of(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = np.full(len(pivots), np.inf)
        for part in parts:
            if len(part):
                found = _least_distances(stacked(part["vector"], pivots.shape[1]), part["floor"].to_numpy(), pivots)
                least = np.minimum(least, found.min(axis=0))
        yield pd.DataFrame({"pivot": np.arange(len(pivots), dtype=np.int32), "least": least})

    return of


def _asked_groups(pivots: np.ndarray, furthest: np.ndarray, groups: np.ndarray):
    """Lists for each query the groups of cells that hold a row it may want."""

    def of(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            least = _least_distances(stacked(part["vector"], pivots.shape[1]), part["floor"].to_numpy(), pivots)
            yield part.assign(asked=[np.unique(groups[row]).astype(np.int32) for row in least <= furthest])

    return of


def _best(k: int, pivots: np.ndarray):
    """The k best rows of one block for each of its queries, which come by their own pivots.

    Queries near one another want nearly the same rows, so each few are compared only
    with the rows that one of them wants.
    """

    def of(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            width = pivots.shape[1]
            rows, queries = rows.sort_values("vec_id", kind="stable"), queries.sort_values(["cell", "query_id"])
            all_ids, all_vectors = rows["vec_id"].to_numpy(), stacked(rows["vector"], width)
            cell, apart = rows["cell"].to_numpy(), rows["apart"].to_numpy()
            for at in range(0, len(queries), 64):
                part = queries.iloc[at : at + 64]
                own = stacked(part["vector"], width)
                wanted = apart >= _least_distances(own, part["floor"].to_numpy(), pivots).min(axis=0)[cell]
                ids, scores = all_ids[wanted], products(own, all_vectors[wanted])
                for query, scored in zip(part["query_id"], scores):
                    others = ids != query
                    mine, scored = ids[others], scored[others]
                    chosen = np.arange(len(scored))
                    if len(scored) > k:
                        chosen = np.flatnonzero(scored >= np.partition(scored, len(scored) - k)[len(scored) - k])
                    chosen = chosen[np.lexsort((mine[chosen], -scored[chosen]))][:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": mine[chosen], "score": scored[chosen]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return of


class Search(NamedTuple):
    """What a search compares: ``queries`` with the ``groups`` of cells they ask, and the ``rows`` that some query may want."""

    queries: DataFrame
    rows: DataFrame
    pivots: np.ndarray


def prepare_search(rows: DataFrame, is_query, k: int, scale: int, pivots: int | None = None) -> Search:
    """Group rows and queries by their nearest pivots, and leave out the rows that are too near their pivot for any query."""
    numbers = saved(
        rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), whole_numbers(F.col("embedding"), scale).alias("vector")
        ).distinct()
    )
    count, width = numbers.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    pivots = pivots or min(MOST_PIVOTS, 16 + PIVOTS_PER_ROOT * isqrt(count))
    sample = numbers.orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "vector").limit(pivots).collect()
    sampled = stacked([row["vector"] for row in sample], width or 1)
    centres = np.unique(sampled, axis=0) if sample else np.zeros((1, 1))
    celled = saved(numbers.mapInPandas(_cells(centres), "vec_id long, is_query boolean, vector array<double>, cell int, apart double"))

    queries = celled.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", "cell")
    floors = _floors(np.array([row["vec_id"] for row in sample]), sampled, k)
    queries = saved(queries.mapInPandas(floors, "query_id long, vector array<double>, cell int, floor double"))
    least = queries.select("vector", "floor").mapInPandas(_wanted(centres), "pivot int, least double").groupBy("pivot").agg(F.min("least").alias("least"))
    wanted = saved(celled.join(least, F.col("cell") == F.col("pivot")).where("apart >= least").select("vec_id", "vector", "cell", "apart"))

    cells = wanted.groupBy("cell").agg(F.count(F.lit(1)).alias("count"), F.max("apart").alias("furthest")).toPandas()
    coarse = centres[: 1 + int(cells["count"].sum()) // ROWS_PER_BLOCK]
    groups = ((coarse**2).sum(1) - 2 * centres @ coarse.T).argmin(axis=1)
    furthest = np.full(len(centres), -np.inf)
    furthest[cells["cell"]] = cells["furthest"]
    asked = queries.mapInPandas(_asked_groups(centres, furthest, groups), "query_id long, vector array<double>, cell int, floor double, asked array<int>")
    of_cell = rows.sparkSession.createDataFrame([(i, int(g)) for i, g in enumerate(groups)], "_cell int, grp int")
    return Search(asked, wanted.join(of_cell, F.col("cell") == F.col("_cell")).drop("_cell"), centres)


def best_matches(rows: DataFrame, is_query, k: int = 10, scale: int = 1024, pivots: int | None = None) -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product, exactly.

    ``rows(vec_id, embedding)``; ``is_query`` is a condition on them.  Components count
    as floor(scale * x).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller vec_id, and fewer rows than ``k`` give fewer matches.

    Rows and queries belong to the nearest of some sampled pivots.  The pivots' own
    scores give each query a floor that its best matches reach.  From it follows how far
    from its pivot a row must lie to matter; other rows are left out, first for all
    queries and then for each few of one neighbourhood.  Rows meet queries in blocks of
    a bounded size.  The sample affects speed only.

    Rows without an id and vectors that are null or hold null or non-finite components
    take no part, and equal rows count once.  Shorter vectors count as filled up with zeros.  Scores beyond 64 bits
    stop at the largest or smallest value.
    """
    search = prepare_search(rows, is_query, k, scale, pivots)
    asked = saved(search.queries.select("query_id", "vector", "cell", "floor", F.explode("asked").alias("grp")))
    asking = {row["grp"]: row["count"] for row in asked.groupBy("grp").count().collect()}
    holding = {row["grp"]: row["count"] for row in search.rows.groupBy("grp").count().collect()}
    row_blocks = _per_group({group: 1 + size // ROWS_PER_BLOCK for group, size in holding.items()})
    query_blocks = _per_group({group: 1 + size // QUERIES_PER_BLOCK for group, size in asking.items()})
    block = ["grp", "row_block", "query_block"]
    data = search.rows.where(query_blocks.isNotNull()).select(
        "vec_id", "vector", "cell", "apart", "grp",
        F.pmod(F.xxhash64("vec_id"), row_blocks).cast("int").alias("row_block"),
        F.explode(F.sequence(F.lit(0), query_blocks - 1)).alias("query_block"),
    )
    asked = asked.select(
        "query_id", "vector", "cell", "floor", "grp",
        F.explode(F.sequence(F.lit(0), row_blocks - 1)).alias("row_block"),
        F.pmod(F.xxhash64("query_id"), query_blocks).cast("int").alias("query_block"),
    )
    local = asked.groupBy(*block).cogroup(data.groupBy(*block)).applyInPandas(_best(k, search.pivots), "query_id long, vec_id long, score long")
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _per_group(numbers: dict[int, int]) -> F.Column:
    """The number that belongs to the row's group, or null."""
    return F.element_at(F.create_map(*[F.lit(int(x)) for item in (numbers or {-1: 1}).items() for x in item]), F.col("grp"))
