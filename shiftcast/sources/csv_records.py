"""CSV records from the lines of large files, read by many tasks although quoted fields hold line breaks.

Whether a line break ends a record depends on all quotes before it in the file.  So the
quotes of each stretch of a file, as Spark splits it, are counted first; their running
total tells whether a stretch begins inside a quoted field.  Then every task joins the
lines of its own stretches.  Only records that run over the end of a stretch are put
together afterwards, from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _joined_lines(numbers: dict[int, int], quoted: set[int]):
    """Joins each stretch's lines to records.

    ``numbers`` has the stretches' places by their keys, ``quoted`` those that begin
    inside a quoted field.  Whole records come without a ``stretch``; a piece comes with
    its own and tells whether its record ``begins`` there.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, inside, begins, held = None, False, True, []

        def rows(records: pa.Array, stretch: int | None = None) -> pa.RecordBatch:
            count = len(records)
            columns = [records, pa.array([stretch] * count, pa.int64()), pa.array([begins] * count, pa.bool_())]
            return pa.RecordBatch.from_arrays(columns, ["record", "stretch", "begins"])

        for batch in batches:
            keys = batch.column("key").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else []
            for first, end in zip(edges, edges[1:]):
                if keys[first] != current:
                    if held:
                        yield rows(pa.array(["\n".join(held)]), numbers[current])
                    current, held = int(keys[first]), []
                    inside = current in quoted
                    begins = not inside
                lines = batch.column("line").slice(first, end - first)
                after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
                before = np.concatenate(([inside], after[:-1]))
                inside, records = bool(after[-1]), []
                for at in np.flatnonzero(before | after).tolist():
                    held.append(lines[at].as_py())
                    if not after[at]:
                        record, held = "\n".join(held), []
                        if begins:
                            records.append(record)
                        else:
                            yield rows(pa.array([record]), numbers[current])
                            begins = True
                yield rows(pa.concat_arrays([lines.filter(pa.array(~(before | after))), pa.array(records, pa.string())]))
        if held:
            yield rows(pa.array(["\n".join(held)]), numbers[current])

    return of


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV file or folder at ``path`` as text, headers included, in a column ``record``.

    Fields that hold quotes must be quoted and double them.  Of each stretch, of which
    Spark's own list of the files' parts has as many, its place and quotes reach the driver.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    stretches = lines.groupBy(file.alias("file"), start.alias("start"), F.xxhash64(file, start).alias("key")).agg((F.sum(quotes) % 2).alias("odd"))
    numbers, quoted, last, inside = {}, set(), None, False
    for row in sorted(stretches.collect()):
        inside = inside and row["file"] == last
        numbers[row["key"]] = len(numbers)
        if inside:
            quoted.add(row["key"])
        inside, last = inside != bool(row["odd"]), row["file"]
    joined = lines.select(F.xxhash64(file, start).alias("key"), F.col("value").alias("line")).mapInArrow(
        _joined_lines(numbers, quoted), "record string, stretch long, begins boolean"
    )
    if not quoted:
        return joined.select("record")
    in_order = Window.orderBy("stretch", "begins")
    pieces = joined.where("stretch is not null").withColumn("number", F.sum(F.col("begins").cast("int")).over(in_order))
    torn = pieces.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("stretch", "begins", "record"))).alias("pieces"))
    return joined.where("stretch is null").select("record").unionAll(torn.select(F.array_join("pieces.record", "\n").alias("record")))


def parse_records(records: DataFrame, columns: list[str], header: list[str | None], options: dict) -> DataFrame:
    """Records as text columns.  Blank records are left out, and so are those equal to the files' ``header``."""
    record = F.rtrim("record", F.lit("\r"))
    names = [f"c{i}" for i in range(len(columns))]
    fields = records.where(record != "").select(F.from_csv(record, ", ".join(f"{n} STRING" for n in names), options).alias("fields")).select("fields.*")
    is_header = F.lit(True)
    for name, value in zip(names, header):
        is_header = is_header & F.col(name).eqNullSafe(F.lit(value))
    return fields.where(~is_header).toDF(*columns)
