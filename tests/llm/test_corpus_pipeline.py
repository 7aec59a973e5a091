"""The corpus pipeline: what its stages hand on, and a whole run over a small corpus with odd rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from shiftcast.llm.tokens import read_vocabulary
from tests.llm import corpora


def test_packed_sequences_hold_their_token_ids(spark):
    docs = spark.createDataFrame([(1, "one short text"), (2, "another one")], "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert len(packed) == 2 and all(len(r["ids"]) == r["length"] > 1 and r["ids"][-1] == 1 for r in packed)


def test_a_whole_run_packs_good_texts_once_or_twice(spark):
    """Made-up shouting is labelled poor; everything else must come out whole, near-duplicates as one."""
    good = [(i, corpora.prose(60 + i % 50, i), "en", f"s{i % 3}") for i in range(600)]
    poor = [(1000 + i, corpora.prose(60, i).upper().replace(" ", "!! "), "en", "s0") for i in range(300)]
    long = corpora.prose(900, 99)
    odd = [(2000, long, "en", "s1"), (2001, long + " ba", "en", "s1"), (2002, long, None, None), (2003, None, None, None), (None, good[0][1], "en", "s2")]
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([*good, *poor, *odd], "doc_id long, text string, lang string, source string").write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(r[0], 1) for r in good] + [(r[0], 0) for r in poor]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))

    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
    filled = Counter()
    for rows in pieces.values():
        for r in rows:
            filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 4096
    assert sum(i is not None and 1000 <= i < 1300 for i in pieces) <= 3
    assert not {2001, 2002} & set(pieces)
    texts = {r[0]: r[1] for r in [*good, *odd] if r[0] is not None}
    encode = Tokenizer.from_str(read_vocabulary()).encode
    for doc_id, rows in pieces.items():
        assert len(rows) <= 2
        if doc_id in texts:
            assert all(r["ids"] == [*encode(texts[doc_id] or "", add_special_tokens=False).ids, 1] for r in rows)
    words = Counter({i: len((t or "").split()) for i, t in texts.items()})
    taken = sum(len(rows) * words[i] for i, rows in pieces.items())
    assert 1.3 * sum(words.values()) < taken < 1.7 * sum(words.values())
