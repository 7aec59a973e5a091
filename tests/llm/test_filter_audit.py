"""The word matrix and the filter audit against plain counts over small texts."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from shiftcast.llm import term_matrix as T
from shiftcast.llm.filter_audit import audit_filters
from tests.llm import corpora


def made_documents() -> list[tuple]:
    """Ordinary, short, repetitive, shouting, marked and repeated texts under a few languages, some with one id."""
    rows = [(r[0], r[1], r[2]) for r in corpora.rows() if len(r[1] or "") < 100_000]
    for i in range(120):
        text = corpora.prose(150 + i, i % 50)
        text = [text, text + " same" * 400, text.upper(), text + " 5% & more", text.replace(" ", " ", 9), ""][i % 6]
        rows.append((3000 - i, text, ("en", "de", "", None)[i % 4]))
    return rows + [(2999, rows[-1][1], "en"), (2999, rows[-1][1], "en"), (None, rows[5][1], "en"), (None, None, "de")]


def failing(rows: list[tuple]) -> list[str]:
    first: dict[str, float] = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", float("inf")), float("inf") if doc_id is None else doc_id)
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)) + "D" * any(c in text for c in "#$%&*|")
        found.append(fails + "E" * (first[text] < (float("inf") if doc_id is None else doc_id)))
    return found


def test_every_order_removes_what_a_plain_run_removes(spark):
    rows = made_documents()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(2900, 2990)] + [(2950, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, fails string, words int").repartition(5)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    fails, expected = failing(rows), {}
    assert {x for f in fails for x in f} == set("ABCDE")
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        removed_by: Counter[str] = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                removed_by[letter] += len(gone)
                redundant = sum(letter in f for _, f in own) - len(gone)
                lost = [sum(i in marked for i, _ in gone) for marked in (good, toxic)]
                expected[part, order, step] = [len(left), len(gone), redundant, sum(f == letter for _, f in own), *lost]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    assert found == {key: tuple(values) for key, values in expected.items()}


@pytest.mark.parametrize("most_words", [60, 4_000_000])
def test_the_matrix_holds_every_word_count_under_common_numbers(spark, monkeypatch, most_words):
    monkeypatch.setattr(T, "WORDS_PER_SHARD", most_words)
    monkeypatch.setattr(T, "WORDS_PER_BUCKET", most_words)
    rows = [(i, r[1]) for i, r in enumerate(made_documents())]
    matrix = T.term_matrix(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), ["doc_id"])
    words = {r["number"]: bytes(r["word"]) for r in matrix.words.collect()}
    assert len(set(words.values())) == len(words) == matrix.words.count()
    assert max(words) < (len(words) if most_words > 60 else 2 * len(words) + 200)
    counts = {}
    for shard in matrix.shards.collect():
        for row, start, end in zip(shard["rows"], [0, *shard["ends"]], shard["ends"]):
            counts[row["doc_id"]] = Counter({words[n]: c for n, c in zip(shard["columns"][start:end], shard["counts"][start:end])})
    assert counts == {i: Counter((text or "").encode().split()) for i, text in rows}


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(corpora.nothing(spark), labels).isEmpty()
