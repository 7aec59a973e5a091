"""Whitened embeddings: principal components of equal variance, from exact sums."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm import exact_spectrum as X
from shiftcast.llm.neighbours import stacked
from shiftcast.llm.vectors import usable

SCALE = 64
COMPONENTS = 32
LIMB_BITS = 32


class Whitening(NamedTuple):
    """Fitted on ``rows`` vectors: ``sums`` of their whole numbers, unit ``vectors`` as columns, and each one's
    ``variance`` and share of all variance, ``explained``."""

    rows: int
    sums: list[int]
    vectors: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        centred = numbers - np.array([float(Fraction(s, self.rows)) for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variance > 0, centred @ self.vectors / np.sqrt(self.variance), np.nan)


def whole_numbers(rows: DataFrame) -> DataFrame:
    """Vectors without nulls and non-finite entries, each entry c as floor(64 * c)."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(SCALE))))
    return rows.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))


def _products(numbers: np.ndarray) -> np.ndarray:
    """Sums of the products of every two columns, as exact whole numbers."""
    if len(numbers) * float(np.abs(numbers).max(initial=0)) ** 2 < 1 << 53:
        return (numbers.T.astype(float) @ numbers.astype(float)).astype(np.int64).astype(object)
    exact = numbers.astype(object)
    return exact.T @ exact


def _cell_sums(vectors: DataFrame, width: int) -> dict[int, int]:
    """Sums over all rows of the products of every two entries, the first of which is a 1 before the vector.

    Each task adds up its rows, and Spark adds up the tasks' sums, which travel in parts of 32 bits.
    """
    upper = np.triu_indices(width + 1)

    def sums(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1), object)
        for part in parts:
            rows = np.zeros((len(part), width + 1), np.int64)
            rows[:, 0] = 1
            for row, vector in zip(rows, part["vector"]):
                row[1 : 1 + len(vector)] = vector
            total = total + _products(rows)
        values = total[upper]
        for limb in range(5):
            rest = values >> LIMB_BITS
            low = values if limb == 4 else values - (rest << LIMB_BITS)
            yield pd.DataFrame({"cell": np.arange(len(values)), "limb": limb, "value": low.astype(np.int64)})
            values = rest

    summed = vectors.select("vector").mapInPandas(sums, "cell int, limb int, value long").where("value <> 0").groupBy("cell", "limb").agg(F.sum("value").alias("value"))
    cells: dict[int, int] = {}
    for row in summed.collect():
        cells[row["cell"]] = cells.get(row["cell"], 0) + (row["value"] << LIMB_BITS * row["limb"])
    return cells


def _in_tasks(spark: SparkSession, items: list[tuple], schema: str, solve: Callable[[list[tuple]], pd.DataFrame], out: str, at_once: int) -> list:
    """What ``solve`` gives for each few items, in tasks of their own."""

    def of(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), at_once):
                yield solve(list(part.iloc[at : at + at_once].itertuples(index=False, name=None)))

    tasks = min(-(-len(items) // at_once), 4 * spark.sparkContext.defaultParallelism)
    return spark.createDataFrame(items, schema).repartition(max(1, tasks)).mapInPandas(of, out).collect()


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The largest principal components of ``vectors(vector array<long>)``; None without rows or entries.

    Variances and vectors come from the exact characteristic polynomial of the integer
    scatter matrix (see :mod:`shiftcast.llm.exact_spectrum`).  The driver holds numbers
    per pair of dimensions, never rows.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    cells = _cell_sums(vectors, width)
    sums = [[0] * (width + 1) for _ in range(width + 1)]
    for cell, (i, j) in enumerate(zip(*np.triu_indices(width + 1))):
        sums[i][j] = sums[j][i] = cells.get(cell, 0)
    rows, totals = sums[0][0], sums[0][1:]
    scatter = [[rows * sums[i + 1][j + 1] - totals[i] * totals[j] for j in range(width)] for i in range(width)]
    trace = sum(scatter[i][i] for i in range(width))

    def residues(items: list[tuple]) -> pd.DataFrame:
        primes = [int(p) for (p,) in items]
        return pd.DataFrame({"prime": primes, "coefficients": list(X.polynomials_modulo(scatter, primes))})

    primes = [(p,) for p in X.primes_for(X.coefficient_bound(scatter))]
    found = _in_tasks(vectors.sparkSession, primes, "prime long", residues, "prime long, coefficients array<long>", 16)
    polynomial = X.joined({row["prime"]: row["coefficients"] for row in found})
    roots = X.largest_roots(polynomial, min(width, components))

    def solved(items: list[tuple]) -> pd.DataFrame:
        vectors = [(place, X.eigenvectors(scatter, int(root), times).T.ravel()) for place, root, times in items]
        return pd.DataFrame(vectors, columns=["place", "entries"])

    items = [(place, str(root), times) for place, (root, times) in enumerate(roots)]
    found = sorted(_in_tasks(vectors.sparkSession, items, "place int, root string, times int", solved, "place int, entries array<double>", 1))
    columns = np.concatenate([np.reshape(row["entries"], (-1, width)) for row in found])[:components].T
    values = [root for root, times in roots for _ in range(times)][:components]
    unit = 1 << X.ROOT_BITS
    variance = np.array([float(Fraction(v, unit * rows * rows)) for v in values])
    explained = np.array([float(Fraction(v, unit * trace)) if trace else np.nan for v in values])
    return Whitening(rows, totals, columns, variance, explained)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of all whitened rows departs from the identity; components without variance don't count."""
    kept = np.flatnonzero(fitted.variance > 0)
    width = len(fitted.sums)

    def sums(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(kept) + 1, len(kept) + 1))
        for part in parts:
            rows = np.column_stack([np.ones(len(part)), fitted.apply(stacked(part["vector"], width))[:, kept]])
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    summed = vectors.select("vector").mapInPandas(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros((len(kept) + 1) ** 2)
    for row in summed.collect():
        total[row["cell"]] = row["value"]
    total = total.reshape(len(kept) + 1, -1) / fitted.rows
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(kept))).max(initial=0))


def _deviation(numbers: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Sum over dimensions of (rows * number - sum)^2; None beyond 64 bits."""
    most = fitted.rows * float(np.abs(numbers).max(initial=0)) + max(abs(s) for s in fitted.sums)
    if len(fitted.sums) * most**2 < 1 << 62:
        return ((fitted.rows * numbers - np.array(fitted.sums)) ** 2).sum(axis=1).tolist()
    exact = ((fitted.rows * numbers.astype(object) - np.array(fitted.sums, object)) ** 2).sum(axis=1)
    return [value if value < 1 << 63 else None for value in exact]


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``rows(vec_id, embedding)``: one row per vector and component, the largest variance first.

    Entries count as floor(64 * c).  Columns: ``vec_id``, ``component`` from 1, ``n``
    (vectors fitted on, which are all), ``deviation`` (the sum over dimensions of the
    square of n times the entry less the dimension's sum; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (see :func:`identity_error`).

    Vectors that are null or hold null or non-finite entries are left out; shorter ones
    count as filled up with zeros.  Repeated rows count as often as they occur.
    Components without variance have null ``whitened``.  Without usable vectors there are no rows.
    """
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = whole_numbers(rows)
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    error, width, count = identity_error(vectors, fitted), len(fitted.sums), len(fitted.variance)

    def of(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            numbers = np.zeros((len(part), width), np.int64)
            for row, vector in zip(numbers, part["vector"]):
                row[: len(vector)] = vector
            yield pd.DataFrame(
                {
                    "vec_id": part["vec_id"].repeat(count),
                    "component": np.tile(np.arange(1, count + 1), len(part)),
                    "n": fitted.rows,
                    "deviation": pd.array(_deviation(numbers, fitted), "Int64").repeat(count),
                    "whitened": fitted.apply(numbers).ravel(),
                    "explained": np.tile(fitted.explained, len(part)),
                    "identity_error": error,
                }
            )

    found = vectors.mapInPandas(of, schema)
    return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("whitened", "explained")})
