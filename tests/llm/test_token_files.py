"""Token files as an exact round trip, and their coded boundaries against plain lists."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftcast.llm import token_files
from shiftcast.llm.tokens import read_vocabulary
from tests.llm import corpora


@pytest.mark.parametrize("highest", [1, 2, 50, 100_000])
def test_every_boundary_is_found_alone_and_with_all(highest):
    for count in (1, 2, 255, 256, 257, 3000):
        numbers = np.cumsum(np.random.default_rng(count).integers(0 if highest == 1 else 1, highest + 1, count))
        coded = token_files.Boundaries.of(numbers)
        assert coded.all().tolist() == numbers.tolist()
        assert [coded[i] for i in range(count)] == numbers.tolist()
        bits = 8 * (len(coded.upper) + len(coded.lower))
        assert bits <= count * (2 + np.log2(max(1, numbers[-1] / count)) + 1) + 16


@pytest.mark.parametrize("block", [50, 1 << 18])
def test_files_hold_all_ids_in_order_of_doc_id(spark, monkeypatch, block):
    monkeypatch.setattr(token_files, "TOKENS_PER_BLOCK", block)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "tokens")
    token_files.write_token_files(corpora.documents(spark), read_vocabulary(), path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in corpora.rows()), key=lambda i: (i is None, i))
    place = 0
    for r in found:
        assert r["start"] == place and len(r["ids"]) == 4 * r["n_tokens"]
        place += r["n_tokens"]
    encode = Tokenizer.from_str(read_vocabulary()).encode
    whole = sorted((str(r[0]), [*encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in corpora.rows())
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == whole


def test_no_documents_give_empty_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "tokens")
    token_files.write_token_files(corpora.nothing(spark), read_vocabulary(), path)
    assert token_files.read_token_files(spark, path).isEmpty()
