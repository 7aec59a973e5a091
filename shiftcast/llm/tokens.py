"""Whole texts to token ids with a word-based vocabulary, and exact counts of token lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftcast.llm.grouping import saved

WORD_VOCABULARY = "word_bpe_49k.json"
#: A worker keeps the ids of at most twice as many words of up to so many characters: some 100 MB, 300 MB at most.
MOST_WORDS_KEPT = 250_000
LONGEST_WORD_KEPT = 64
CLOSING_MARKS = ".,!;:?%&$#*"
#: Bytes of text whose words are looked up together.
TEXT_AT_ONCE = 1 << 22
LENGTHS_PER_BLOCK = 1024


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default the word vocabulary in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit bytes, encoded when first asked for.

    Holds for vocabularies that drop white space, lower-case and keep letters apart
    from punctuation: there a text's ids are those of its words in a row.  Words that
    differ only in ASCII capitals or in closing punctuation share their encoding.

    Once ``MOST_WORDS_KEPT`` words are held they are set aside, and those asked for
    again come back, so that rare words go and frequent ones stay.  Long words, as a
    text without spaces is one, are encoded anew each time.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self._encode = Tokenizer.from_str(vocabulary).encode
        self._aside: dict[str, bytes] = {}

    @staticmethod
    def _stem(word: str) -> str:
        """What of a word has to be encoded: ASCII in lower case, without closing marks after a letter or digit."""
        if word.isascii() and "<|" not in word:
            word = word.lower()
        stem = word.rstrip(CLOSING_MARKS)
        return stem if stem and stem[-1].lower()[-1].isalnum() else word

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= MOST_WORDS_KEPT:
            self._aside = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_WORD_KEPT:
            return self._ids(word)
        if word in self._aside:
            return self._keep(word, self._aside[word])
        stem = self._stem(word)
        if len(stem) < len(word):
            return self._keep(word, self[stem] + self[word[len(stem) :]])
        return self._keep(word, self._ids(word) if stem == word else self[stem])

    def _ids(self, word: str) -> bytes:
        return np.array(self._encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, stems: set[str]) -> None:
        """Encode those stems together that are new, which takes half the time of one after another."""
        new = [w for w in stems if w and w not in self and w not in self._aside and len(w) <= LONGEST_WORD_KEPT and "<|" not in w]
        if len(new) < 2:
            return
        found = self._encode(" ".join(new), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in new])
        cuts = 4 * np.searchsorted([start for start, _ in found.offsets], ends)
        ids, first = np.array(found.ids, "<u4").tobytes(), 0
        for word, cut in zip(new, cuts.tolist()):
            self._keep(word, ids[first:cut])
            first = cut

    def of(self, text: str | None) -> bytes:
        if not text:
            return b""
        words = text.replace("\n", " ").split(" ")
        self._learn({self._stem(w) for w in set(words) if w not in self and w not in self._aside and len(w) <= LONGEST_WORD_KEPT})
        return b"".join(map(self.__getitem__, words))

    def of_each(self, texts: pa.Array) -> Iterator[bytes]:
        """What :meth:`of` gives for each text.

        A word is looked up once for some megabytes of texts, however often they have it.
        Only stems and closing marks are kept, so that more words fit in.
        """
        texts = pc.fill_null(texts, "")
        stretch = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TEXT_AT_ONCE
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(texts)]):
            words = pc.ascii_split_whitespace(texts.slice(start, end - start))
            coded = words.flatten().dictionary_encode()
            different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            stems = list(map(self._stem, different))
            self._learn(set(stems))
            ids = [self[stem] + self[word[len(stem) :]] if len(stem) < len(word) else self[stem] for word, stem in zip(different, stems)]
            yield from pc.binary_join(pa.ListArray.from_arrays(words.offsets, pa.array(ids, pa.binary()).take(coded.indices)), b"").to_pylist()


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The vocabulary's word ids, which a Python worker keeps from one task to the next."""
    return WordIds(vocabulary)


def token_length(text, vocabulary: str) -> F.Column:
    """The number of tokens of a text column; 0 for null."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = word_ids(vocabulary)
        for texts in parts:
            yield texts.map(lambda text: len(ids.of(text)) // 4).astype("int64")

    return of(text)


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """How many documents have each token length, with what each length means as a context limit.

    One row per length that occurs: ``documents`` of that length, ``documents_at_least``
    and ``tokens_at_least`` of this length or more, ``truncated_tokens`` that remain if
    every document is cut to this length, and ``share_within``, the share of documents
    that fit uncut.  Null and empty texts have length 0; no documents give no rows.
    """
    lengths = docs.select(token_length(F.col("text"), vocabulary).alias("length"))
    return with_suffix_sums(saved(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Sums from each length to the longest, taken within blocks of lengths and then over the blocks."""
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents"))
    counts = counts.withColumn("block", F.floor(F.col("length") / LENGTHS_PER_BLOCK))
    blocks = counts.groupBy(F.col("block").alias("_block")).agg(F.sum("documents").alias("_docs"), F.sum("tokens").alias("_tokens"))
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_docs").over(longer), F.lit(0)).alias("_docs_above"),
        F.coalesce(F.sum("_tokens").over(longer), F.lit(0)).alias("_tokens_above"),
        F.sum("_docs").over(everything).alias("_all_docs"),
        F.sum("_tokens").over(everything).alias("_all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("length"))
    return (
        counts.withColumn("_docs_here", F.sum("documents").over(within))
        .withColumn("_tokens_here", F.sum("tokens").over(within))
        .join(blocks, F.col("block") == F.col("_block"))
        .withColumn("documents_at_least", F.col("_docs_here") + F.col("_docs_above"))
        .withColumn("tokens_at_least", F.col("_tokens_here") + F.col("_tokens_above"))
        .select(
            "length",
            "documents",
            "documents_at_least",
            "tokens_at_least",
            (F.col("_all_tokens") - F.col("tokens_at_least") + F.col("length") * F.col("documents_at_least")).alias("truncated_tokens"),
            ((F.col("_all_docs") - F.col("documents_at_least") + F.col("documents")) / F.col("_all_docs")).alias("share_within"),
        )
    )
