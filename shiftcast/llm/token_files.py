"""Token ids of a corpus in files: one long array of ids, with the documents' boundaries in Elias-Fano code."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.tokens import word_ids

END_OF_DOCUMENT = 1
TOKENS_PER_BLOCK = 1 << 18
ONES_PER_SAMPLE = 256


class Boundaries:
    """Rising whole numbers in about two bits each beside their low bits.

    Of n numbers up to m, the lowest log2(m / n) bits of each lie side by side in
    ``lower``.  The rest is coded in ``upper``: number i sets the bit at its remaining
    value plus i.  ``samples`` holds the place of every 256th set bit, so that any
    number is found without reading the others.
    """

    def __init__(self, count: int, low_bits: int, upper: bytes, lower: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.upper, self.lower = np.frombuffer(upper, np.uint8), np.frombuffer(lower, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, numbers: np.ndarray) -> Boundaries:
        """Code at least one number; none may be smaller than the one before it."""
        low_bits = max(0, (int(numbers[-1]) // len(numbers)).bit_length() - 1)
        places = (numbers >> low_bits) + np.arange(len(numbers))
        upper = np.zeros(places[-1] + 1, np.uint8)
        upper[places] = 1
        lower = (numbers[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (upper, lower.ravel())]
        return cls(len(numbers), low_bits, *packed, places[::ONES_PER_SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """Number i, from the bits between two samples."""
        sample, ones = divmod(i, ONES_PER_SAMPLE)
        first = int(self.samples[sample]) >> 3
        last = int(self.samples[sample + 1]) >> 3 if sample + 1 < len(self.samples) else len(self.upper)
        bits = np.flatnonzero(np.unpackbits(self.upper[first : last + 1], bitorder="little"))
        place = 8 * first + int(bits[np.searchsorted(bits, int(self.samples[sample]) & 7) + ones])
        at = i * self.low_bits
        low = int.from_bytes(self.lower[at >> 3 : (at + self.low_bits + 7) >> 3].tobytes(), "little") >> (at & 7)
        return (place - i) << self.low_bits | low & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))
        lower = np.unpackbits(self.lower, count=self.count * self.low_bits, bitorder="little").reshape(self.count, -1)
        return (places - np.arange(self.count)) << self.low_bits | lower @ (1 << np.arange(self.low_bits, dtype=np.int64))


BOUNDARY_COLUMNS = "low_bits int, upper binary, lower binary, samples binary"


def _blocks(vocabulary: str):
    """Joins documents in order to blocks; a block ends with the document that fills it."""
    width = "<u2" if max(json.loads(vocabulary)["model"]["vocab"].values()) < 1 << 16 else "<u4"
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(vocabulary), TaskContext.get().partitionId()
        doc_ids, texts, ends, start = [], [], [0], 0
        kind = pa.int64()

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4").astype(width).tobytes()
            marks = Boundaries.of(np.array(ends[1:]))
            values = [part, start, width[1:], len(doc_ids), ends[-1], ids, marks.low_bits, *(x.tobytes() for x in (marks.upper, marks.lower, marks.samples))]
            kinds = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), *[pa.binary()] * 3]
            columns = [pa.array([v], k) for v, k in zip(values, kinds)] + [pa.array([doc_ids], pa.list_(kind))]
            return pa.RecordBatch.from_arrays(columns, ["part", "start", "width", "documents", "tokens", "ids", "low_bits", "upper", "lower", "samples", "doc_ids"])

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.of_each(batch.column(1))):
                texts.append(ids + end)
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(texts[-1]) // 4)
                if ends[-1] >= TOKENS_PER_BLOCK:
                    yield block()
                    start += ends[-1]
                    doc_ids, texts, ends = [], [], [0]
        if doc_ids:
            yield block()

    return of


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Write the token ids of ``docs(doc_id, text)`` in ascending order of doc_id, each document closed by token 1.

    ``path`` becomes a Parquet table of blocks.  A row holds a stretch of the whole
    array: ``ids`` in 2 bytes each (4 for vocabularies of more than 65,536 tokens),
    the ``doc_ids`` and where each document ends (see :class:`Boundaries`).  Blocks
    are ordered by ``part`` and ``start``, their place within the part.

    Null and empty texts are written as the closing token alone.  Documents without a
    doc_id come last; equal doc_ids are ordered by a hash of their texts.  No documents
    give a table without rows.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part int, start long, width string, documents long, tokens long, ids binary, {BOUNDARY_COLUMNS}, doc_ids array<{kind}>"
    in_order = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(_blocks(vocabulary), schema).write.parquet(path)


def _documents(before: dict[int, int]):
    """Takes blocks apart; ``before`` has the number of ids before each part."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, width, count, low_bits, *packed = (batch.column(c)[row].as_py() for c in ("part", "start", "width", "documents", "low_bits", "upper", "lower", "samples"))
                ends = Boundaries(count, low_bits, *packed).all()
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), f"<{width}").astype("<u4")
                starts = np.concatenate(([0], ends[:-1]))
                whole = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer((4 * np.append(starts, ends[-1])).astype(np.int32)), pa.py_buffer(ids)])
                place = pa.array(before[part] + start + starts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values, place, pa.array(ends - starts), whole], ["doc_id", "start", "n_tokens", "ids"])

    return of


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of files written by :func:`write_token_files`, one row each: ``doc_id``, ``start`` (all
    ids before it in the whole array), ``n_tokens`` and ``ids`` as little-endian 32-bit numbers.

    Of each part, which one task has written, one number reaches the driver.
    """
    blocks = spark.read.parquet(path)
    before, total = {}, 0
    for row in blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect():
        before[row["part"]] = total
        total += row["tokens"]
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(_documents(before), f"doc_id {kind}, start long, n_tokens long, ids binary")
