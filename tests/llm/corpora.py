"""Small documents and conversations for the tests, made up here, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that documents may carry under names the operators use themselves.
EXTRA = ("size", "rank", "length", "fingerprint", "copies", "stats", "root", "_copy", "_key", "_bucket")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)


def prose(words: int, seed: int) -> str:
    r = random.Random(seed)
    made = ["".join(r.choice(("ba", "ti", "on", "er", "the", "lo", "sh")) for _ in range(r.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def rows() -> list[tuple]:
    """Ordinary texts, near and exact copies, and nulls, empty, white, repeated and very long ones."""
    texts: list[tuple] = [(i, prose(40 + i, i), "en", f"s{i % 3}") for i in range(40)]
    long = prose(900, 99)
    texts += [(100, long, "en", "s0"), (101, long + " ba", "en", "s1"), (102, long, "en", "s0"), (102, long, "en", "s0")]
    texts += [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t ", "en", None), (203, "Ba.", "en", "s2"), (203, "Ba.", "en", "s2")]
    texts += [(None, "no id here at all", "en", "s0"), (204, prose(30_000, 5), "en", "s4"), (205, "Ünï İΣ ́x <|endoftext|> don't 12 3\x1f4", "fr", "s4")]
    return [(i, t, lang, source, len(t or ""), *EXTRA) for i, t, lang, source in texts]


def documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
