"""Shard draws, copies of the source mix and quality fits against plain loops over the same rows."""

from __future__ import annotations

import math
import os
import struct
import tempfile
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from shiftcast.llm import mixing, quality, sharding
from tests.llm import corpora


def hashed(*values: int | str | bytes | None) -> int:
    """XXH64 of the values, each seeded by the one before: 8 bytes for ints, text as UTF-8, nothing for null."""
    digest = 42
    for value in values:
        if value is not None:
            data = struct.pack("<q", value) if isinstance(value, int) else value.encode() if isinstance(value, str) else value
            digest = xxhash.xxh64_intdigest(data, digest)
    return digest


def plain_shard(key: int | None, tree: list[sharding.Place]) -> int:
    among = tree
    for field, level in enumerate(("region", "rack", "shard")):
        weights = defaultdict(float)
        for place in among:
            weights[place[field]] += place.weight
        scores = {i: math.log(((hashed(key, level, struct.pack("<i", i)) >> 11) + 0.5) / 2**53) / w for i, w in weights.items()}
        among = [place for place in among if place[field] == max(scores, key=scores.get)]
    return among[0].shard


def test_shards_equal_a_plain_draw_down_the_tree(spark):
    uneven = [sharding.Place(0, 0, 0, 1.0), sharding.Place(0, 0, 1, 2.5), sharding.Place(0, 1, 2, 0.5), sharding.Place(1, 2, 3, 4.0)]
    keys = spark.range(500).select("id").union(spark.sql("select cast(null as long)"))
    for tree in (sharding.even_tree(), uneven):
        found = keys.select("id", sharding.shard_of(F.col("id"), tree).alias("shard")).collect()
        assert [r["shard"] for r in found] == [plain_shard(r["id"], tree) for r in found]


def test_written_shards_hold_every_document_once(spark):
    docs = corpora.documents(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "shards")
    sharding.write_shards(docs, path)
    written = spark.read.parquet(path)
    assert written.select(*docs.columns).exceptAll(docs).isEmpty() and written.count() == docs.count()
    assert all(r["shard"] == plain_shard(r["doc_id"], sharding.even_tree()) for r in written.select("doc_id", "shard").collect())


def test_the_mix_takes_the_copies_of_a_plain_running_total(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "repeat('w ', cast(id * id % 83 as int)) as text", "if(id % 5 = 0, null, concat('s', id % 3)) as source")
    source = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    found = mixing.mix_sources(docs).collect()
    by_source = defaultdict(list)
    for r in found:
        by_source[source[r["doc_id"]]].append(r)
    expected = {}
    for name, rows in by_source.items():
        signed = lambda r: (hashed(r["doc_id"]) + 2**63) % 2**64
        rows.sort(key=lambda r: (r["size"], signed(r)))
        rate = math.floor(2**20 * rows[0]["target"] / rows[0]["source_size"])
        total = hashed(name, struct.pack("<i", 0)) % 2**20
        for r in rows:
            expected[r["doc_id"]] = ((total + rate) >> 20) - (total >> 20)
            total += rate
    assert len(by_source) == 4 and {r["doc_id"]: r["copies"] for r in found} == expected


def rising_means(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest values that never fall: neighbours that do are averaged until none is left."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.concatenate([np.full(int(n), value) for value, _, n in blocks])


def test_quality_scores_equal_a_fit_over_all_rows_at_once(spark):
    made = [(i, corpora.prose(20 + i % 70, i) if i % 3 else corpora.prose(40, i).title(), int(i % 3 > 0 or i % 7 == 0)) for i in range(900)]
    rows = spark.createDataFrame(made, "doc_id long, text string, quality int").withColumn("stats", quality.statistics(F.col("text")))
    model = quality.fit_quality(rows.select("doc_id", "stats", "quality"))
    local = rows.select("stats", "quality", quality.fold(F.col("doc_id")).alias("fold")).toPandas()
    learned, checked = local[local["fold"] == 0], local[local["fold"] == 2]

    x, y = model.kernel.features(learned["stats"]), learned["quality"].to_numpy(float)
    penalty = np.full(x.shape[1], quality.RIDGE * len(x))
    penalty[0] = 1e-9
    weights = np.linalg.lstsq(np.vstack([x, np.diag(np.sqrt(penalty))]), np.concatenate([y, np.zeros(x.shape[1])]), rcond=None)[0]
    assert x @ model.weights == pytest.approx(x @ weights, abs=1e-6)

    points = pd.DataFrame({"raw": model.raw(checked["stats"]), "quality": checked["quality"]}).groupby("raw")["quality"].agg(["mean", "size"])
    curve = dict(zip(points.index, rising_means(points["mean"].to_numpy(), points["size"].to_numpy())))
    assert model.score(checked["stats"]) == pytest.approx([curve[raw] for raw in model.raw(checked["stats"])], abs=1e-9)
