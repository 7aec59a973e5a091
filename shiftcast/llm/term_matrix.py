"""Documents by words: a sparse count matrix in compressed rows, with one numbering of all words."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.grouping import saved

WORDS_PER_SHARD = 4_000_000
DISTINCT_PER_SHARD = 250_000
WORDS_PER_BUCKET = 500_000


class TermMatrix(NamedTuple):
    """``shards`` has a row per stretch of documents: ``rows`` (what was kept of each document), ``ends`` (where
    each row's entries end), ``columns`` (word numbers) and ``counts``.  ``words(word, number)`` numbers the words."""

    shards: DataFrame
    words: DataFrame


def _array(rows: Iterable) -> pa.ListArray:
    """One list that holds all the rows."""
    rows = rows if isinstance(rows, pa.Array) else pa.array(rows)
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


class _Shard:
    """Documents whose words are numbered as they come."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.documents: list[np.ndarray] = []
        self.kept: list[pa.Array] = []
        self.size = 0

    def add(self, text: bytes | None) -> None:
        """Words are what stands between ASCII white space."""
        words, numbers = (text or b"").split(), self.numbers
        for word in words:
            if word not in numbers:
                numbers[word] = len(numbers)
        self.documents.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def full(self) -> bool:
        return self.size >= WORDS_PER_SHARD or len(self.numbers) >= DISTINCT_PER_SHARD

    def row(self) -> pa.RecordBatch:
        """The shard with its words in order of their checksums; numbers take as few bytes as they need."""
        words, width = list(self.numbers), max(1, len(self.numbers))
        order = np.argsort(np.fromiter(map(zlib.crc32, words), np.int64, len(words)), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        of_document = np.repeat(np.arange(len(self.documents)), [len(d) for d in self.documents])
        entries, counts = np.unique(of_document * width + np.concatenate(self.documents), return_counts=True)
        documents, columns = np.divmod(entries, width)
        ends = np.searchsorted(documents, np.arange(len(self.documents)), "right")
        packed = [b" ".join([words[i] for i in order]), place[columns].astype("<u4").tobytes(), counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()]
        lists = [_array(pa.concat_arrays(self.kept)), _array(ends.astype(np.int32))]
        return pa.RecordBatch.from_arrays([*lists, *(pa.array([x], pa.binary()) for x in packed)], ["rows", "ends", "words", "columns", "counts"])


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        kept, first = batch.column(1), 0
        for row, text in enumerate(batch.column(0).cast(pa.binary()), 1):
            shard.add(text.as_py())
            if shard.full():
                shard.kept.append(kept.slice(first, row - first))
                yield shard.row()
                shard, first = _Shard(), row
        if first < batch.num_rows:
            shard.kept.append(kept.slice(first))
    if shard.documents:
        yield shard.row()


def _split(buckets: int):
    """Cuts each shard's words into buckets by their checksums."""
    edges = [(b << 32) // buckets for b in range(buckets + 1)]

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch.column("shard").to_pylist(), batch.column("words")):
                words = words.as_py().split()
                cuts = [bisect_left(words, edge, key=zlib.crc32) for edge in edges]
                found = [(b, b" ".join(words[first:end])) for b, (first, end) in enumerate(zip(cuts, cuts[1:])) if first < end]
                if found:
                    numbers, parts = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([shard] * len(found)), pa.array(parts, pa.binary())], ["bucket", "shard", "words"])

    return of


def _numbered(buckets: int, list_words: bool):
    """Numbers the words of each bucket as they come; gives each shard's numbers, or the words with theirs."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers = None, {}
        for batch in batches:
            for bucket, shard, words in zip(*(batch.column(c).to_pylist() for c in ("bucket", "shard", "words"))):
                if bucket != current:
                    current, numbers = bucket, {}
                words, known = words.split(), len(numbers)
                for word in words:
                    if word not in numbers:
                        numbers[word] = len(numbers)
                if list_words:
                    new = [word for word in words if numbers[word] >= known]
                    yield pa.RecordBatch.from_arrays([pa.array(new, pa.binary()), pa.array([bucket + buckets * numbers[w] for w in new], pa.int64())], ["word", "number"])
                else:
                    found = np.fromiter(map(numbers.__getitem__, words), "<u4", len(words)).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([bucket], pa.int32()), pa.array([found], pa.binary())], ["shard", "bucket", "numbers"])

    return of


def _renumbered(buckets: int):
    """Replaces each shard's own word numbers by the common ones."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found, ends, columns, counts = (batch.column(c)[row].as_py() for c in ("found", "ends", "columns", "counts"))
                common = [x["bucket"] + buckets * np.frombuffer(x["numbers"], "<u4").astype(np.int64) for x in found or []]
                columns = np.concatenate([np.zeros(0, np.int64), *common])[np.frombuffer(columns, "<u4")]
                counts = np.frombuffer(counts, f"<u{len(counts) // max(1, ends[-1]) or 1}").astype(np.int32)
                one = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays([one.column("rows"), one.column("ends"), _array(columns), _array(counts)], ["rows", "ends", "columns", "counts"])

    return of


def term_matrix(docs: DataFrame, keep: list[str]) -> TermMatrix:
    """Count the words of every whole ``text``, and keep the columns ``keep`` beside each document's row.

    Tasks number the words of their shards on their own.  The shards' word lists, which
    are far shorter than the texts, then meet in buckets, where each word gets one
    number for all shards, and the shards' entries take these.  A task holds one shard,
    which ends with the document that fills it, or the distinct words of one bucket;
    there are as many buckets as the lists' length asks for.

    Words are the maximal runs of characters other than ASCII white space, told apart
    by case.  Their numbers start near 0 and have few gaps.  Null and empty texts give
    rows without entries; no documents give no shards.
    """
    rows = docs.select("text", F.struct(*[docs[c] for c in keep]).alias("row"))
    kept = rows.schema["row"].dataType.simpleString()
    schema = f"rows array<{kept}>, ends array<int>, words binary, columns binary, counts binary"
    shards = saved(rows.mapInArrow(_shards, schema).withColumn("shard", F.monotonically_increasing_id()))
    listed = shards.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    buckets = 1 + listed // (8 * WORDS_PER_BUCKET)
    lists = shards.select("shard", "words").mapInArrow(_split(buckets), "bucket int, shard long, words binary")
    lists = lists.repartition("bucket").sortWithinPartitions("bucket", "shard")
    numbers = lists.mapInArrow(_numbered(buckets, False), "shard long, bucket int, numbers binary")
    found = numbers.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("bucket", "numbers"))).alias("found"))
    whole = shards.drop("words").join(found, "shard", "left")
    matrix = whole.mapInArrow(_renumbered(buckets), f"rows array<{kept}>, ends array<int>, columns array<bigint>, counts array<int>")
    return TermMatrix(matrix, lists.mapInArrow(_numbered(buckets, True), "word binary, number long"))


def _row_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ends, counts = (batch.column(c)[row].values.to_numpy() for c in ("ends", "counts"))
            sums = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
            words, distinct = np.diff(sums[ends], prepend=0), np.diff(ends, prepend=0).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("rows")[row].values, pa.array(words), pa.array(distinct)], ["row", "words", "distinct_words"])


def row_totals(matrix: TermMatrix) -> DataFrame:
    """The kept columns of each document with its row's sum, ``words``, and number of entries, ``distinct_words``."""
    kept = matrix.shards.schema["rows"].dataType.elementType.simpleString()
    totals = matrix.shards.select("rows", "ends", "counts").mapInArrow(_row_totals, f"row {kept}, words long, distinct_words long")
    return totals.select("row.*", "words", "distinct_words")
