"""Raw documents to packed training sequences: drop poor texts, drop near-duplicates, mix sources, pack."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shiftcast.llm.mixing import mixed_documents
from shiftcast.llm.packing import pack_documents
from shiftcast.llm.quality import keep_good
from shiftcast.llm.simhash import keep_one_of_each
from shiftcast.llm.tokens import read_vocabulary
from shiftcast.session import work_path
from shiftcast.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 4-word shingles are linked by at most 4 bits."""
    return keep_one_of_each(docs, words=4, most_bits=4)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids with their place in sequences of 4096."""
    return pack_documents(docs, read_vocabulary(), with_ids=True)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents; each result is written once and reread by the next stage."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
