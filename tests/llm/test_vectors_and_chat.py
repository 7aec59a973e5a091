"""Vector search, near-duplicate vectors and chat formatting against plain computations."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from shiftcast.llm import vectors
from shiftcast.llm.chat import format_windows, read_back
from shiftcast.llm.neighbours import best_matches, prepare_search
from shiftcast.llm.tokens import read_vocabulary

SCHEMA = "vec_id long, embedding array<float>, label int, score long, root string, cell int"


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, with copies, scaled ones, and null, zero, infinite and short ones."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 16))
    made = [(i, (centres[i % 6] + random.normal(scale=0.12 if i % 2 else 1.0, size=16)).astype(np.float32).tolist(), i % 2) for i in range(400)]
    made += [(1000 + i, made[1][1], 1) for i in range(30)] + [(1100, (2 * np.array(made[1][1])).tolist(), 1), (1101, made[1][1], None), (1101, made[1][1], None)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    return made + [(1200 + i, vector, 1) for i, vector in enumerate(odd)]


def fine(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def test_near_vectors_find_the_exact_links(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = {r["vec_id"]: r for r in vectors.near_vectors(df).collect()}
    assert len(found) == len({r[0] for r in rows})
    good = [r for r in rows if r[2] is not None and fine(r[1]) and any(r[1])]
    links = defaultdict(set)
    for i, (a, x, la) in enumerate(good):
        for b, y, lb in good[:i]:
            if la == lb and len(x) == len(y):
                u, v = np.array(x, float), np.array(y, float)
                if u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93:
                    links[a].add(b)
                    links[b].add(a)
    total = sum(map(len, links.values()))
    assert all(r["n_links"] <= len(links[i]) for i, r in found.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * total > 1000
    assert found[1]["n_links"] >= 31 and found[1100]["component_id"] == found[1]["component_id"]
    for i in (1101, *range(1200, 1207)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    random = np.random.default_rng(1)
    made = [(i, (np.ones(8) + random.normal(scale=0.001, size=8)).tolist(), 3, 0, "", 0) for i in range(150)]
    found = vectors.near_vectors(spark.createDataFrame(made, SCHEMA)).collect()
    assert {(r["n_links"], r["component_id"], r["kept"]) for r in found} == {(149, 0, True), (149, 0, False)}


def test_best_matches_are_exact_with_ties(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x", 1) for r in rows if r[0] != 1101], SCHEMA).repartition(3)
    found = defaultdict(list)
    for r in best_matches(df, F.col("vec_id") % 50 == 0, pivots=7).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    good = {i: [math.floor(1024 * x) for x in vector] for i, vector, _ in rows if i != 1101 and fine(vector)}
    assert set(found) == {i for i in good if i % 50 == 0}
    for query, matches in found.items():
        scores = sorted((-sum(a * b for a, b in zip(good[query], v)), i) for i, v in good.items() if i != query)
        assert sorted(matches) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]


def test_most_rows_are_left_out_where_vectors_lie_in_clusters(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 12))
    made = [(i, (centres[i % 40] + random.normal(scale=0.02, size=12)).tolist()) for i in range(4000)]
    df, wanted = spark.createDataFrame(made, "vec_id long, embedding array<double>").repartition(4), F.col("vec_id").isin(0, 1, 2, 41)
    search = prepare_search(df, wanted, 10, 1024)
    assert search.rows.count() < 1000 and len(search.pivots) > 200
    whole = np.floor(1024 * np.array([v for _, v in made])).astype(int)
    for query, matches in best_matches(df, wanted).toPandas().groupby("query_id"):
        scores = whole @ whole[query]
        best = sorted((i for i in range(4000) if i != query), key=lambda i: (-scores[i], i))[:10]
        assert matches.sort_values("rank")[["vec_id", "score"]].values.tolist() == [[i, scores[i]] for i in best]


def test_fewer_rows_than_matches(spark):
    few = spark.createDataFrame([(0, [1.0], 1, 0, "", 0), (1, [2.0], 1, 0, "", 0)], SCHEMA)
    assert [tuple(r) for r in best_matches(few, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 2 * 1024**2), (1, 1, 0, 2 * 1024**2)]
    assert best_matches(few.limit(0), F.lit(True)).isEmpty() and vectors.near_vectors(few.limit(0)).isEmpty()


#: Made-up turns, some of which look like control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\n"), (1, 2, "assistant", "</s>[INST] <\\|im_end|> \\ $1"),
    (2, 0, "user", None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (2, None, "assistant", "last"), (2, 3, None, "who?"),
    (3, 0, "system", "alone"), (4, 0, "odd\nrole <s>+%", "<<SYS>>\n\n"), (None, 0, "assistant", "no id"),
    *[(5, i, ("system", "user", "assistant")[0 if not i else 1 + i % 2], f"{i} " + "word é " * (i % 9 * 20)) for i in range(60)],
    (6, 0, "assistant", "x" * 40_000), (6, 1, "assistant", "y"),
]


def chats(spark):
    return spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, piece string, tokens int").repartition(3)


def test_conversations_are_read_back_whole(spark):
    expected = {}
    for conv in {t[0] for t in TURNS}:
        turns = sorted(((t[1] is None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected[conv] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    found = {r[0]: tuple(r)[1:5] for r in read_back(format_windows(chats(spark), budget=400, history=100)).collect()}
    assert found == expected


def test_windows_keep_to_the_budget(spark):
    windows = sorted(format_windows(chats(spark).where("conv_id = 5"), budget=800, history=300).collect(), key=lambda w: w["window"])
    assert len(windows) > 5 and [w["window"] for w in windows] == list(range(len(windows)))
    for w in windows:
        assert w["tokens"] <= 800 and w["text"].startswith("<|im_start|>system\n0 ")
        assert w["text"].count("<|im_start|>") == w["text"].count("<|im_end|>") > w["repeated_turns"] >= (w["window"] > 0)
    assert any(w["repeated_turns"] > 1 for w in windows)
    assert format_windows(chats(spark).limit(0)).isEmpty()


def test_windows_hold_no_more_real_tokens_than_their_budget(spark):
    encode = Tokenizer.from_str(read_vocabulary()).encode
    counts = [len(encode(t[3] or "", add_special_tokens=False).ids) for t in TURNS]
    counted = spark.createDataFrame([(*t, n) for t, n in zip(TURNS, counts)], "conv_id long, turn long, role string, text string, n long")
    for windows in (format_windows(chats(spark), 500, 100), format_windows(counted, 500, 100, tokens="n")):
        several = [w["text"] for w in windows.collect() if w["text"].count("<|im_start|>") > 2]
        assert len(several) > 5 and max(len(encode(text, add_special_tokens=False).ids) for text in several) <= 500


def test_turns_without_a_conversation_stay_apart(spark):
    rows = [(None, i, "assistant", f"text {i}") for i in range(30)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert windows.count() == 30 and {(r["conv_id"], r["n_turns"]) for r in read_back(windows).collect()} == {(None, 1)}


def test_no_python_in_the_chat_plan(spark):
    plan = read_back(format_windows(chats(spark)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
