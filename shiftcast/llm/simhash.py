"""Near-duplicate documents by SimHash fingerprints, searched with a Golay code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.grouping import connected, group_bounds, pairs_within, saved, spanning_links, whole_groups

SHINGLE_WORDS = 4
MOST_BITS = 4

#: Generator polynomial of the perfect [23, 12, 7] Golay code.
GOLAY = 0b110001110101
#: The fingerprint's segments as (first bit, bits); each fits in one 23-bit code word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SMALL_GROUP = 6
HASHES_AT_ONCE = 100_000


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words or a null text.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set if
    more than half of the shingle hashes have it.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text, words: int = SHINGLE_WORDS) -> F.Column:
    """The text column's fingerprint as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the error patterns of up to 4 bits that
    lead to a code word: one for most, six where the nearest code word is 3 bits away; -1 fills up."""

    def remainder(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY << bit - 11
        return value

    upper = np.array([remainder(i << 11) for i in range(4096)])
    errors = np.full((2048, 6), -1)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            at = upper[pattern >> 11] ^ pattern & 2047
            errors[at, filled[at]] = pattern
            filled[at] += 1
    return upper, errors


def near_code_words(values: np.ndarray) -> np.ndarray:
    """Indices of the code words within 4 bits of each 23-bit value, the nearest first, -1 where there are no more.

    Two values that differ in at most 2 bits have a code word in common; of two that
    differ in at most 1 bit, each has the other's nearest one.
    """
    upper, errors = _golay_tables()
    patterns = errors[upper[values >> 11] ^ values & 2047]
    return np.where(patterns < 0, -1, (values[:, None] ^ patterns) >> 11)


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every fingerprint, as (row, key): any two within 4 bits share at least one.

    At most 4 differing bits over three segments leave two segments with (0, up to 2)
    or (1, 1) of them.  The first case is met by one segment's bits with the other's
    near code words, the second by one segment's nearest code word with the other's
    near ones.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    near = [near_code_words(p) for p in parts]
    rows, keys = [], []

    def add(table: int, first: np.ndarray, second: np.ndarray) -> None:
        row, column = np.nonzero((first >= 0) & (second >= 0))
        whole = (table << 40) | (first << 12) | second
        rows.append(row)
        keys.append(np.broadcast_to(whole, np.broadcast_shapes(first.shape, second.shape))[row, column])

    for x in range(3):
        for y in range(3):
            if x != y:
                add(3 * x + y, parts[x][:, None], near[y])
            if x < y:
                add(9 + x + y, near[x][:, :1], near[y])
                add(9 + x + y, near[x][:, 1:], near[y][:, :1])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 5_000):
            part = prints[at : at + 5_000]
            rows, keys = search_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "fingerprint"])


def _linked(most_bits: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            prints = table.column("fingerprint").to_numpy()
            starts, sizes = group_bounds(table.column("key").to_numpy())
            a, b = pairs_within(starts, sizes, SMALL_GROUP)
            close = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= most_bits
            left, right = [prints[a[close]]], [prints[b[close]]]
            for at, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
                own = prints[at : at + size]
                i, j = spanning_links(size, lambda i, rest: np.bitwise_count((own[rest] ^ own[i]).view(np.uint64)) <= most_bits)
                left.append(own[i])
                right.append(own[j])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return of


def _rooted(rows: DataFrame, most_bits: int) -> DataFrame:
    """The distinct fingerprints of ``rows(doc_id, fingerprint)`` with their smallest doc_id, ``first_id``, and their group's ``root``."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError("the code finds pairs of up to 4 differing bits")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    keyed = prints.select("fingerprint").mapInArrow(_keyed, "key long, fingerprint long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_linked(most_bits), "a long, b long")
    roots = connected(links)
    return prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` (up to 4) bits.

    ``docs(doc_id, text)`` gives one row per input row: ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest doc_id reachable by links, its
    own included.  Equal fingerprints are reduced to one before the search, so copies
    cost nothing there; keys hold distinct fingerprints only, as 8 bytes each.

    Null and empty texts have fingerprint 0 and are grouped like any other.  Rows with
    the same doc_id but different texts belong each to its own text's group.  Rows without a doc_id get
    a fingerprint and no group unless a row with an id is linked to them.
    """
    rows = saved(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    members = _rooted(rows, most_bits)
    lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(lowest, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return rows.join(groups, rows["fingerprint"] == groups["_print"], "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without their near-duplicates: of each group the one with the smallest doc_id stays.

    Columns are those of ``docs``.  Of rows in a group that share the smallest doc_id, the
    text with the smallest hash stays, once; rows with one doc_id in different groups are
    documents of their own.  Rows without a doc_id can't be told apart and all stay.
    """
    text_hash = F.xxhash64(docs["text"])
    rows = saved(docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(docs["text"], words).alias("fingerprint")))
    groups = _rooted(rows, most_bits).select(F.col("fingerprint").alias("_print"), "root")
    firsts = rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    kept = firsts.join(groups, F.col("fingerprint") == F.col("_print")).groupBy("root").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash"))
    nested = docs.where(docs["doc_id"].isNotNull()).select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["doc_id"], text_hash.alias("_hash"))
    joined = nested.join(kept, (F.col("doc_id") == F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")))
    numbered = joined.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id", "_hash").orderBy("_hash")))
    return numbered.where("_copy = 1").select("document.*").unionAll(docs.where(docs["doc_id"].isNull()))
