"""Pack documents into sequences of a fixed number of tokens with as few sequences as possible."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.grouping import hash_bucket, saved, with_positions
from shiftcast.llm.tokens import WordIds, word_ids

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
RANK_BITS = 44
TOKENS_PER_BATCH = 1_000_000


def _pieces(vocabulary: str, size: int, with_ids: bool):
    """Cuts documents into pieces; batches end once they hold ``TOKENS_PER_BATCH`` tokens, so that long texts don't add up."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batch: pa.RecordBatch, words: WordIds) -> Iterator[tuple]:
        for row, text in enumerate(batch.column(1)):
            whole = words.of(text.as_py()) + end
            for piece, at in enumerate(range(0, len(whole), 4 * size)):
                part = whole[at : at + 4 * size]
                yield row, piece, size * piece, len(part) // 4, zlib.crc32(part), *[np.frombuffer(part, "<i4")] * with_ids

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        for batch in batches:
            pieces, held = cut(batch, words), 0
            kept: list[tuple] = []
            for piece in chain(pieces, [None]):
                if kept and (piece is None or held >= TOKENS_PER_BATCH):
                    row, number, *longs = map(list, zip(*kept))
                    ids = [pa.array(longs.pop(), pa.list_(pa.int32()))] if with_ids else []
                    columns = [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), *(pa.array(x, pa.int64()) for x in longs), *ids]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    kept, held = [], 0
                if piece:
                    kept.append(piece)
                    held += piece[3]

    return of


def _pair(free: np.ndarray, total: int) -> list[int] | None:
    """Two free lengths with this sum, the larger one as large as possible."""
    smaller = np.arange(1, total // 2 + 1)
    found = np.flatnonzero((free[smaller] > 0) & (free[total - smaller] > (smaller == total - smaller)))
    return [total - int(smaller[found[0]]), int(smaller[found[0]])] if len(found) else None


def exact_fill(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three free lengths that fill the gap exactly."""
    if free[gap]:
        return [gap]
    if pair := _pair(free, gap):
        return pair
    for first in np.flatnonzero(free[: gap - 1])[::-1]:
        if 3 * first < gap:
            break
        free[first] -= 1
        pair = _pair(free, gap - int(first))
        free[first] += 1
        if pair:
            return [int(first), *pair]
    return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences of ``size`` tokens from so many pieces of each length.

    Returns (how many sequences, [(length, pieces of it in each)]).  The longest piece
    left opens a sequence; the gap takes one, two or three lengths that fill it exactly,
    else the longest that fits, and so on.  Each plan is used as often as its lengths
    last, so work depends on the number of lengths and not on that of pieces.
    """
    free = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    plans = []
    longest = size
    while True:
        while longest and not free[longest]:
            longest -= 1
        if not longest:
            return plans
        chosen, gap = [longest], size - longest
        free[longest] -= 1
        while gap:
            more = exact_fill(free, gap)
            if not more:
                fits = np.flatnonzero(free[: gap + 1])
                if not len(fits):
                    break
                more = [int(fits[-1])]
            for length in more:
                free[length] -= 1
            chosen += more
            gap -= sum(more)
        held = Counter(chosen)
        times = 1 + min(int(free[length]) // each for length, each in held.items())
        for length, each in held.items():
            free[length] -= (times - 1) * each
        plans.append((times, sorted(held.items(), reverse=True)))


def _placed(plans: list[tuple[int, list[tuple[int, int]]]]):
    """Gives each piece its sequence and offset by its length and its rank among pieces of that length."""
    used: Counter[int] = Counter()
    table, sequence = [], 0
    for times, runs in plans:
        offset = 0
        for length, each in runs:
            table.append((length << RANK_BITS | used[length], sequence, each, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    firsts, sequences, eaches, offsets = np.array(sorted(table), np.int64).reshape(-1, 4).T.copy()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            key = lengths << RANK_BITS | ranks
            at = np.searchsorted(firsts, key, "right") - 1
            turn, within = np.divmod(key - firsts[at], eaches[at])
            columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            columns |= {"sequence_id": pa.array(sequences[at] + turn), "offset": pa.array(offsets[at] + within * lengths)}
            yield pa.RecordBatch.from_pydict(columns)

    return of


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every document's tokens, each closed by token 1, in sequences of at most ``size`` tokens.

    Only documents longer than a sequence are cut, into full pieces and a rest.  One
    row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence, plus the
    token ``ids`` themselves if asked for.  Only the count of pieces per length, at
    most ``size`` numbers, is planned on the driver.

    Pieces are ranked and placed without their ids, which join them afterwards.

    Null and empty texts become a piece with the closing token alone.  Repeated rows
    and null ids are packed like any other; no documents give no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    cut = docs.select("doc_id", "text").mapInArrow(_pieces(vocabulary, size, with_ids), f"{schema}{', ids array<int>' * with_ids}")
    if with_ids:
        cut = saved(cut.withColumn("_row", F.monotonically_increasing_id()))
        narrow, schema = cut.drop("ids"), f"{schema}, _row long"
    else:
        narrow = cut = saved(cut)
    counts = {row["length"]: row["count"] for row in narrow.groupBy("length").count().collect()}
    bucketed = narrow.withColumn("_bucket", hash_bucket(sum(counts.values()), "doc_id", "piece"))
    ranked = with_positions(bucketed, ["length"], ["_bucket"], ["doc_id", "piece", "ids_crc32"], "rank").drop("_bucket")
    placed = ranked.mapInArrow(_placed(plan_sequences(counts, size)), f"{schema}, sequence_id long, offset long")
    return placed.join(cut.select("_row", "ids"), "_row").drop("_row") if with_ids else placed
