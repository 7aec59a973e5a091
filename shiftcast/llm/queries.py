"""The corpus operators as jobs over the tables of one folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.chat import format_windows, read_back
from shiftcast.llm.filter_audit import audit_filters
from shiftcast.llm.licenses import scan_licenses
from shiftcast.llm.mixing import mix_sources
from shiftcast.llm.neighbours import best_matches
from shiftcast.llm.packing import pack_documents
from shiftcast.llm.quality import score_quality
from shiftcast.llm.sharding import shard_documents
from shiftcast.llm.simhash import near_duplicates
from shiftcast.llm.token_files import read_token_files, write_token_files
from shiftcast.llm.tokens import length_histogram, read_vocabulary
from shiftcast.llm.vectors import near_vectors
from shiftcast.llm.whitening import whiten
from shiftcast.session import work_path
from shiftcast.sources.tables import read_table


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprints and groups of near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth vec_id."""
    return best_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their near-duplicates of the same label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards that their doc_id decides."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources at weights 3, 1 and 2 takes of each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents by token length, with what remains of them at each context limit."""
    return length_histogram(read_table(spark, data_dir, "documents"), read_vocabulary())


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their formatted windows."""
    return read_back(format_windows(conversations))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files, with a checksum of the ids read back."""
    path = work_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(read_table(spark, data_dir, "documents"), read_vocabulary(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents in every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 largest whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
