"""Operators on documents against plain computations over small texts, odd rows included."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftcast.llm import licenses, mixing, packing, quality, sharding, simhash, tokens
from shiftcast.llm.tokens import WordIds, length_histogram, read_vocabulary, word_ids
from tests.llm import corpora


def collected(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


@pytest.fixture(scope="module")
def docs(spark):
    return corpora.documents(spark).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count_of_bits():
    for *_, text in [(r[1],) for r in corpora.rows() if len(r[1] or "") < 10_000]:
        assert simhash.text_fingerprint(text) == plain_fingerprint(text)


def test_search_keys_meet_for_any_four_bits():
    random = np.random.default_rng(3)
    prints = random.integers(0, 2**63, 2000, dtype=np.uint64) * np.uint64(2)
    changed = prints.copy()
    for i in range(len(changed)):
        for bit in random.permutation(64)[: 1 + i % 4]:
            changed[i] ^= np.uint64(1) << np.uint64(bit)
    found = []
    for values in (prints, changed):
        keys = defaultdict(set)
        for row, key in zip(*simhash.search_keys(values)):
            keys[row].add(key)
        found.append(keys)
    assert all(found[0][i] & found[1][i] for i in range(len(prints)))


def test_near_duplicates_equal_all_pairs(docs):
    found = collected(simhash.near_duplicates(docs))
    assert len(found) == docs.count()
    prints = [int(r["fingerprint"], 16) for r in found]
    group = list(range(len(found)))
    for _ in found:
        for i in range(len(found)):
            for j in range(len(found)):
                same = found[i]["doc_id"] is not None and found[i]["doc_id"] == found[j]["doc_id"]
                if same or (prints[i] ^ prints[j]).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in range(len(found))):
            break
    smallest = defaultdict(lambda: math.inf)
    for r, g in zip(found, group):
        if r["doc_id"] is not None:
            smallest[g] = min(smallest[g], r["doc_id"])
    assert [r["component_id"] for r in found] == [None if smallest[g] == math.inf else smallest[g] for g in group]
    by_id = {r["doc_id"]: r["component_id"] for r in found}
    assert by_id[102] == 100 and by_id[101] == 100 and by_id[201] == by_id[202] == 200


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in collected(kept) if r["doc_id"] is not None)
    assert ids == [*range(40), 100, 200, 203, 204, 205]
    assert kept.where("doc_id is null").count() == 1


def test_different_texts_under_one_id_all_stay(spark):
    one, other = corpora.prose(200, 1), corpora.prose(200, 2)
    rows = [(7, one), (7, one), (7, other), (8, other), (None, one), (None, one)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter({(7, one): 1, (7, other): 1, (None, one): 2})


def test_mix_meets_targets_and_repeats(docs):
    found = collected(mixing.mix_sources(docs))
    assert found == collected(mixing.mix_sources(docs)) or sorted(map(str, found)) == sorted(map(str, collected(mixing.mix_sources(docs))))
    assert len(found) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in found)
    sizes = Counter()
    for row in corpora.rows():
        sizes[row[3]] += len((row[1] or "").encode().split())
    total, order = 1.5 * sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets, open_ = {}, set(order)
    while True:
        share = (total - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        open_ -= full
    targets |= {s: share * weights[s] for s in open_}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)
    by_size = {(r["source_size"], round(r["target"], 6)) for r in found}
    assert by_size == {(sizes[s], round(targets[s], 6)) for s in order}


def test_documents_with_maps_are_mixed(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "'one two' as text", "'s' as source", "map('a', id) as more")
    assert 59 <= mixing.mixed_documents(docs).count() <= 61


def test_mixed_words_come_near_the_targets(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 97 as int)) as text", "concat('s', id % 4) as source")
    per_source = mixing.mix_sources(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] for r in collected(per_source))


def test_packing_is_a_round_trip(docs, vocabulary):
    encode = Tokenizer.from_str(vocabulary).encode
    found = collected(packing.pack_documents(docs, vocabulary, with_ids=True))
    whole = Counter((r[0], *encode(r[1] or "", add_special_tokens=False).ids, 1) for r in corpora.rows())
    pieces = defaultdict(list)
    for r in found:
        assert r["length"] == len(r["ids"]) <= 4096 and r["start"] == 4096 * r["piece"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces[r["doc_id"]].append(r)
    single = Counter({key: n for key, n in whole.items() if n == 1})
    for key in single:
        own = sorted(pieces[key[0]], key=lambda r: r["piece"])
        assert sum((r["ids"] for r in own), []) == list(key[1:])
    assert len(pieces[102]) == sum(n for key, n in whole.items() if key[0] == 102) * len(pieces[100])
    filled = defaultdict(int)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 4096
    assert len(filled) <= math.ceil(sum(filled.values()) / 4096) + 1


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_piece_once(seed):
    random = np.random.default_rng(seed)
    counts = Counter(random.integers(1, 101, 300).tolist())
    plans = packing.plan_sequences(dict(counts), 100)
    used = Counter()
    for times, runs in plans:
        assert sum(length * each for length, each in runs) <= 100
        for length, each in runs:
            used[length] += times * each
    assert used == counts
    rooms: list[int] = []
    for length in sorted(counts.elements(), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - length)
    assert sum(times for times, _ in plans) <= len(rooms)


def test_word_by_word_ids_equal_those_of_whole_texts(vocabulary):
    encode = Tokenizer.from_str(vocabulary).encode
    odd = ["", " ", "á H̱ ẖ. İs", "it's IT'S '.s", "x<|endoftext|>y <|ENDOFTEXT|>", " a b\x1fc\x85d", "12.5% (a,b).", "ΣΣ. ẞ", "$$$ a&&&b!!", "kİ, İ;"]
    for text in [*odd, *(r[1] or "" for r in corpora.rows())]:
        ids = np.frombuffer(word_ids(vocabulary).of(text), "<u4").tolist()
        assert ids == encode(text, add_special_tokens=False).ids, text[:50]


@pytest.mark.parametrize("at_once", [1, 5000, 1 << 22])
def test_ids_of_many_texts_look_up_a_shared_word_once(vocabulary, monkeypatch, at_once):
    monkeypatch.setattr(tokens, "TEXT_AT_ONCE", at_once)
    encode = Tokenizer.from_str(vocabulary).encode
    texts = [None, "", " \t", "one\ttwo\r\n\x0bthree\x0c!\x1f!", "a\xa0b\u2003c", "x<|endoftext|>y", "İ, ẞ. ΣΣ", "z" * 200, *(r[1] for r in corpora.rows()), None]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(vocabulary).of_each(pa.array(texts, pa.string()))]
    assert found == [encode(text or "", add_special_tokens=False).ids for text in texts]
    assert list(WordIds(vocabulary).of_each(pa.array([], pa.string()))) == []

    class Counted(WordIds):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    words = Counted(vocabulary)
    assert len(list(words.of_each(pa.array(["same few words"] * 1000)))) == 1000
    assert words.asked <= {1: 3000, 5000: 12}.get(at_once, 3)


def test_texts_without_spaces_do_not_fill_the_cache(vocabulary):
    words = WordIds(vocabulary)
    for i in range(50):
        assert len(words.of(f"{i}x" * 2000)) > 4
    assert not words
    words.of(corpora.prose(500, 1))
    assert 0 < len(words) <= 500 and max(map(len, words)) <= 64


def test_length_histogram_answers_every_limit(docs, vocabulary):
    encode = Tokenizer.from_str(vocabulary).encode
    lengths = [len(encode(r[1] or "", add_special_tokens=False).ids) for r in corpora.rows()]
    found = collected(length_histogram(docs, vocabulary))
    assert {r["length"]: r["documents"] for r in found} == Counter(lengths)
    for r in found:
        limit = r["length"]
        assert r["documents_at_least"] == sum(n >= limit for n in lengths)
        assert r["tokens_at_least"] == sum(n for n in lengths if n >= limit)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["share_within"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_shards_grow_into_the_new_one_only(docs):
    found = collected(sharding.shard_documents(docs))
    by_crc = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in corpora.rows())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == by_crc
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_move_rows_only_between_changed_subtrees(spark):
    tree = sharding.even_tree()
    heavier = [p._replace(weight=2.0) if p.shard == 5 else p for p in tree]
    moved = spark.range(20_000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    counts = {(r["a"], r["b"]): r["count"] for r in moved.groupBy("a", "b").count().collect()}
    assert all(a == b or b // 4 == 1 for a, b in counts)
    assert not any(a in (6, 7) and b in (6, 7) and a != b for a, b in counts)
    share = Counter()
    for (_, b), n in counts.items():
        share[b] += n / 20_000
    assert share[5] == pytest.approx(2 / 9, abs=0.02) and share[0] == pytest.approx(1 / 9, abs=0.02)


def test_quality_is_learned_from_labels(spark):
    made = [(i, corpora.prose(60, i) if i % 3 else corpora.prose(60, i).upper().replace(" ", "!! "), i % 3 > 0) for i in range(1500)]
    docs = spark.createDataFrame([*made, (5000, None, None), (5001, "", None)], "doc_id long, text string, good boolean").repartition(4)
    labels = docs.where("good is not null").selectExpr("doc_id", "int(good) as quality")
    found = quality.score_quality(docs, labels).join(labels.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"), "left").collect()
    assert len(found) == 1502 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    held = [r for r in found if r["held_out"] and r["quality"] is not None]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 for r in held)
    assert sum(r["predicted"] == r["quality"] for r in held) >= 0.98 * len(held)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.where("good").count() >= 980 and kept.where("not good").count() <= 10


def test_quality_without_labels_keeps_everything(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r["score"], r["predicted"]) for r in quality.score_quality(docs, labels).collect()} == {(0.5, 1)}
    assert quality.keep_good(docs, labels).count() == docs.count()


def test_license_notices_are_told_apart(spark):
    lines = {
        1: ("Released under the MIT License.", "MIT"),
        2: ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        3: ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        4: ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        5: ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        6: ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        7: ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
        8: ("He lost his driving license in spring.", None),
        9: (None, None),
        10: ("", None),
    }
    docs = spark.createDataFrame([(i, t if not t else f"{corpora.prose(300, i)}\n{t}\n{corpora.prose(50, i)}") for i, (t, _) in lines.items()], "doc_id long, text string")
    found = collected(licenses.scan_licenses(docs))
    assert {r["doc_id"]: r["license_id"] for r in found} == {i: x for i, (_, x) in lines.items() if x}
    assert all(r["block"] == lines[r["doc_id"]][0] for r in found) and len(found) == 7


def named_licenses(spark, texts: list[str]) -> list[set[str]]:
    """The licenses found in each text."""
    found = collected(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    return [{r["license_id"] for r in found if r["doc_id"] == i} for i in range(len(texts))]


def test_license_names_are_found_over_line_breaks(spark):
    texts = {
        "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or": "GPL-3.0",
        "modify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version 2\nof the License": "GPL-2.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "GPL-3.0",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "BSD-3-Clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "MIT",
    }
    assert named_licenses(spark, list(texts)) == [{x} for x in texts.values()]


def test_short_license_notices_are_found_in_long_lines(spark):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "It is available under the 3-clause BSD license": "BSD-3-Clause",
    }
    texts = [f"{corpora.prose(300, i)} {notice} {corpora.prose(300, i + 50)}" for i, notice in enumerate(notices)]
    assert named_licenses(spark, texts) == [{x} for x in notices.values()]
    assert named_licenses(spark, [" ".join(texts)]) == [set(notices.values())]


def test_licenses_that_open_alike_are_told_apart_by_their_terms(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice.\n\n2. Redistributions in binary form must reproduce the above copyright notice.\n\n"
    )
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal "
        "in the Software without restriction, and to permit persons to whom the Software is furnished to do so"
    )
    end = "THE SOFTWARE IS PROVIDED \"AS IS\"\n\n"
    neither, advertising = "Neither the name of the holder nor the names of its contributors may be used.\n\n", "All advertising materials must display this.\n\n"
    texts = {
        bsd + end: "BSD-2-Clause",
        bsd + neither + end: "BSD-3-Clause",
        bsd + advertising + neither + end: "BSD-4-Clause",
        mit + ".\n\n" + end: "MIT-0",
        mit + ", subject to the following conditions: this notice shall be included.\n\n" + end: "MIT",
    }
    one_line = [text.replace("\n\n", " ") for text in texts]
    assert named_licenses(spark, [*texts, *one_line]) == [{x} for x in texts.values()] * 2
    assert named_licenses(spark, ["".join(texts)]) == [set(texts.values())]


#: The MIT License from its second half-sentence on.
MIT_REST = (
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n"
)


def test_license_texts_are_found_by_their_wording(spark, monkeypatch):
    texts = {
        "Anybody who gets hold of this program may use it for nothing, and is free " + MIT_REST: {"MIT"},
        MIT_REST: {"MIT"},
        corpora.prose(3000, 1) + "\n" + MIT_REST.replace("\n", "\n" + " " * 3000) + corpora.prose(3000, 2): {"MIT"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": {"ISC"},
        "it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License": {"LGPL-2.1"},
        "The memorial was dedicated to the public domain of memory in 1920": set(),
        "This program is not covered by the MIT License": set(),
        "It is under the MIT License, not the GPL v3.": {"MIT"},
    }
    assert named_licenses(spark, list(texts)) == list(texts.values())
    monkeypatch.setattr(licenses.Recognizer, "_ranked", lambda self, block: [(x, 0.0, 0) for x in self.licenses])
    recognizer = licenses.Recognizer(licenses.LICENSES)
    assert not list(recognizer.notices(MIT_REST))


def test_every_license_is_found_by_its_identifier_and_its_names_alone(spark):
    ids = [x.license_id for x in licenses.LICENSES]
    assert named_licenses(spark, [f"// SPDX-License-Identifier: {x}\nint main() {{}}" for x in ids]) == [{x} for x in ids]
    texts = {
        "CC0 1.0 Universal": {"CC0-1.0"},
        "MPL 2.0": {"MPL-2.0"},
        '{"license": "MIT"}': {"MIT"},
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-3.0-or-later": {"MIT", "Apache-2.0", "GPL-3.0"},
        "Covered by the GNU General Public License.\n\n2. How to install": set(),
    }
    assert named_licenses(spark, list(texts)) == list(texts.values())


def test_empty_tables_give_no_rows(spark, vocabulary):
    empty = corpora.nothing(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert simhash.near_duplicates(empty).isEmpty() and simhash.keep_one_of_each(empty).isEmpty()
    assert mixing.mix_sources(empty).isEmpty() and mixing.mixed_documents(empty).isEmpty()
    assert packing.pack_documents(empty, vocabulary).isEmpty() and length_histogram(empty, vocabulary).isEmpty()
    assert sharding.shard_documents(empty).isEmpty() and licenses.scan_licenses(empty).isEmpty()
    assert quality.score_quality(empty, labels).isEmpty() and quality.keep_good(empty, labels).isEmpty()
