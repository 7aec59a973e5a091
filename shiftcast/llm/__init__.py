"""Corpus preparation for training language models: scoring, near-duplicates, mixing,
token counts, packing, sharding, chat formatting, license scans and vector search.

Every operator takes and returns DataFrames.  Corpus-sized data stays in Spark's
partitions; only summaries of a bounded size reach the driver.
"""
