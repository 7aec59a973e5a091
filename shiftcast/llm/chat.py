"""Conversations as training texts: windows of whole turns within a token budget, with a loss mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 2048
HISTORY = 512
#: What the marks around a turn take, whatever the vocabulary.
MARK_TOKENS = 24

#: What may act as a control string of a chat template, as (opening bracket, rest).  A backslash between the two makes it plain text.
CONTROL = r"(<|\[)(\\*)(?=/?s>|/?INST\]|/?SYS>>|\|[A-Za-z0-9_]+\|>)"
ESCAPED = r"(<|\[)(\\*)\\(?=/?s>|/?INST\]|/?SYS>>|\|[A-Za-z0-9_]+\|>)"


def escaped(text) -> F.Column:
    """The text with one backslash more inside each control string, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\")


def unescaped(text) -> F.Column:
    """The text before :func:`escaped`."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def most_tokens(text) -> F.Column:
    """A number of tokens that texts hardly ever exceed: one for every two letters a-z in a row, for each other
    character, and for each further byte of characters beyond ASCII."""
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,2}|[^\sA-Za-z]")) + F.octet_length(text) - F.char_length(text)


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """Cut each conversation into training texts of whole turns, at most ``budget`` tokens each.

    ``conversations(conv_id, turn, role, text)`` gives one row per window: ``conv_id``,
    ``window`` from 0, ``text``, ``repeated_turns`` (how many turns at its start were
    in an earlier window), ``tokens``, and ``loss``, the parts of ``text`` to learn from
    as (start, length) in characters: the texts of assistant turns that aren't repeated.

    A leading system turn opens every window.  Running totals of the turns' tokens
    decide the rest: a window takes new turns while they fit, after up to ``history``
    tokens of the turns just before them.  Only a turn that doesn't fit beside the
    system turn makes a longer window.  The column ``tokens`` may give the number of tokens of
    each text; else it is estimated from the formatted turn, on the safe side.

    Turns are ordered by ``turn``, those without a number last, then by role and text;
    repeated rows are turns of their own.  Null roles and texts count as empty.  Rows
    without a conv_id are conversations of their own, told apart by ``alone``, which is
    null for all others; of these, equal rows are one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    counted = F.coalesce(F.col(tokens).cast("long"), most_tokens(text)) + MARK_TOKENS if tokens else F.lit(None).cast("long")
    conversation = ["conv_id", "alone"]
    order = Window.partitionBy(*conversation).orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = (
        conversations.select("conv_id", alone.alias("alone"), "turn", role.alias("role"), text.alias("text"), counted.alias("size"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("opens", (F.col("place") == 1) & (F.col("role") == "system"))
        .withColumn("header", F.char_length(header))
        .withColumn("piece", F.concat(header, escaped(F.col("text")), F.lit(END)))
        .withColumn("size", F.coalesce("size", most_tokens("piece")).cast("long"))
        .withColumn("chars", F.char_length("piece").cast("long"))
    )
    before = Window.partitionBy(*conversation).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(~F.col("opens"), F.col(column)).otherwise(0)).over(before), F.lit(0))

    turns = turns.withColumn("tokens_before", total("size")).withColumn("chars_before", total("chars"))

    open_size = F.coalesce(F.max(F.when(F.col("opens"), F.col("size"))), F.lit(0))
    ends = F.sort_array(F.collect_list(F.when(~F.col("opens"), F.struct("tokens_before", "size"))))

    def next_start(starts, turn):
        room, last = F.lit(budget) - F.col("open_size"), F.element_at(starts, -1)["start"]
        full = turn["tokens_before"] + turn["size"] - last > room - history
        back = F.greatest(F.lit(0), F.least(F.lit(history), room - turn["size"])).cast("long")
        start = F.struct(turn["tokens_before"].alias("start"), back.alias("history"))
        return F.when(full & (turn["tokens_before"] > last), F.concat(starts, F.array(start))).otherwise(starts)

    none = F.lit(0).cast("long")
    starts = (
        turns.groupBy(*conversation)
        .agg(open_size.alias("open_size"), ends.alias("ends"))
        .select(
            F.struct(*conversation).alias("_conversation"),
            F.aggregate("ends", F.array(F.struct(none.alias("start"), none.alias("history"))), next_start).alias("starts"),
        )
    )
    own = F.size(F.filter("starts", lambda s: s["start"] <= F.col("tokens_before"))) - 1

    def holds(window):
        start = F.get("starts", window)
        return F.col("opens") | (window == F.col("first")) | (start["start"] - F.col("tokens_before") <= start["history"])

    placed = (
        turns.join(starts, F.struct(*conversation) == F.col("_conversation"))
        .withColumn("first", F.when(F.col("opens"), 0).otherwise(own))
        .withColumn("window", F.explode(F.filter(F.sequence("first", F.size("starts") - 1), holds)))
    )
    fresh = (F.col("window") == F.col("first")) & (F.col("role") == "assistant")
    learned = F.struct(
        F.col("chars_before").alias("before"), F.col("header").alias("header"), (F.col("chars") - F.col("header") - len(END)).alias("length")
    )
    windows = placed.groupBy(*conversation, "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.sum(F.when(F.col("window") > F.col("first"), 1).otherwise(0)).alias("repeated_turns"),
        F.sum("size").alias("tokens"),
        F.sort_array(F.collect_list(F.when(fresh, learned))).alias("learned"),
        F.coalesce(F.max(F.when(F.col("opens"), F.col("chars"))), F.lit(0)).alias("open_chars"),
        F.min(F.when(~F.col("opens"), F.col("chars_before"))).alias("from_char"),
    )
    start = lambda x: x["before"] - F.col("from_char") + F.col("open_chars") + x["header"]
    return windows.select(
        *conversation,
        "window",
        F.array_join(F.transform("pieces", lambda x: x["piece"]), "").alias("text"),
        "repeated_turns",
        "tokens",
        F.transform("learned", lambda x: F.struct(start(x).cast("int").alias("start"), x["length"].cast("int").alias("length"))).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Recover from formatted windows what they hold, as one row of digests per conversation.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) cover every
    turn once; ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    pieces = F.split("text", r"\Q" + TURN + r"\E")
    repeated = F.col("repeated_turns").cast("int")
    turns = F.slice(pieces, repeated + 2, F.size(pieces) - repeated - 1)

    def read(turn):
        role = F.url_decode(F.substring_index(turn, "\n", 1))
        text = F.regexp_replace(turn, r"\A[^\n]*\n|\Q<|im_end|>\E\n\z", "")
        return F.concat(role, F.lit("\n"), unescaped(text), F.lit("\n"))

    under_mask = F.transform("loss", lambda x: unescaped(F.substring(F.col("text"), x["start"] + 1, x["length"])))
    read_windows = windows.select(
        "conv_id",
        "alone",
        "window",
        F.size(turns).alias("turns"),
        F.array_join(F.transform(turns, read), "").alias("read"),
        F.array_join(under_mask, "").alias("learned"),
        F.char_length("text").alias("chars"),
    )

    def joined(column: str) -> F.Column:
        parts = F.sort_array(F.collect_list(F.struct("window", column)))
        return F.array_join(F.transform(parts, lambda x: x[column]), "")

    whole = read_windows.groupBy("conv_id", "alone").agg(
        F.sum("turns").alias("n_turns"), joined("read").alias("read"), joined("learned").alias("learned"), F.sum("chars").alias("formatted_chars")
    )
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2("read", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
