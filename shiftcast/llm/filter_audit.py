"""How text filters interact: what each removes, alone and after others, in every order."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.term_matrix import row_totals, term_matrix

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKS = "[#$%&*|]"
ORDERS = ["".join(order) for order in permutations("ABCDE")]


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which filters but the one for repeated texts each document fails, as ``fails``, a string of letters.

    A: fewer than 200 words.  B: fewer than half of its words are distinct.  C: more
    than 3% of its characters are capitals A-Z.  D: one of ``#$%&*|`` occurs.  Also
    gives ``doc_id``, ``part`` (the language) and ``digest`` (equal for equal texts).
    """
    text = F.coalesce(docs["text"], F.lit(""))
    crowded = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.char_length(text)
    flagged = docs.select(
        docs["doc_id"],
        docs["text"],
        F.coalesce(docs["lang"], F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.concat(F.when(crowded, "C").otherwise(""), F.when(text.rlike(MARKS), "D").otherwise("")).alias("marked"),
    )
    counted = row_totals(term_matrix(flagged, ["doc_id", "part", "digest", "marked"]))
    short = F.when(F.col("words") < LEAST_WORDS, "A").otherwise("")
    repetitive = F.when(100 * F.col("distinct_words") < LEAST_DISTINCT_PERCENT * F.col("words"), "B").otherwise("")
    return counted.select("doc_id", "part", "digest", F.concat(short, repetitive, "marked").alias("fails"))


def with_repeats(rows: DataFrame) -> DataFrame:
    """Count ``rows(doc_id, part, digest, fails, good, toxic)`` as ``documents`` by all but the first and third
    column, with an E among ``fails`` for texts that a smaller doc_id has too.

    Rows are counted per text and kind before they meet, so a text that many documents
    share reaches the last step as a few rows.
    """
    kind = ["part", "fails", "good", "toxic"]
    by_id = rows.groupBy("doc_id", "digest", *kind).agg(F.count(F.lit(1)).alias("n"))
    by_text = by_id.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "n")).alias("first")
    )
    id_of_first = F.struct("first.unknown", "first.doc_id")
    lowest = F.min(id_of_first).over(Window.partitionBy("digest"))
    firsts = F.when(id_of_first.eqNullSafe(F.col("lowest")), F.col("first.n")).otherwise(0)
    split = by_text.withColumn("lowest", lowest).withColumn("firsts", firsts)
    both = F.array(
        F.struct(F.col("fails"), F.col("firsts").alias("documents")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("firsts")).alias("documents"))
    )
    counts = split.select("part", "good", "toxic", F.explode(both).alias("x")).select("part", "good", "toxic", "x.*")
    return counts.groupBy(*kind).agg(F.sum("documents").alias("documents")).where("documents > 0")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters do to ``docs(doc_id, text, lang)`` in each of their 120 orders.

    Filters A to D are those of :func:`failed_filters`; E removes texts that a smaller
    doc_id has too, whether or not that document is still there.  One row per ``part``
    (language; null and empty are one), ``filter_order`` and ``step`` from 1 to 5, with
    numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (would fail it but were removed earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed although, or because, ``labels(doc_id,
    quality, toxic)`` has a 1) and ``shapley``, the filter's ``removed`` summed over all orders.

    Null texts count as empty.  Rows with one doc_id are documents of their own and
    don't repeat each other; rows without one come after all others.  Of several labels
    the highest counts.  No documents give no rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    fails = failed_filters(docs)
    labelled = fails.join(known, fails["doc_id"] == known["_labelled"], "left").select(
        "doc_id", "part", "digest", "fails", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic")
    )
    steps = (
        with_repeats(labelled)
        .withColumn("filter_order", F.explode(F.split(F.lit(" ".join(ORDERS)), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1))
        .withColumn("gone", F.expr("translate(earlier, fails, '') <> earlier"))
        .withColumn("fails_it", F.contains("fails", "filter"))
    )
    removed = F.col("fails_it") & ~F.col("gone")

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))

    rows = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~F.col("gone") & ~F.col("fails_it")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("fails_it") & F.col("gone")).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
    )
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
