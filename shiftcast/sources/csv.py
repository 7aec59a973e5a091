"""Headed CSV files as the platform exports them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcast.sources.csv_records import csv_records, parse_records

# Field values a CSV export uses for "missing" (matched exactly, before any trimming).
READER_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


CSV_FORMAT = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}


def _null_tokens(c):
    return F.when(~c.isin(*READER_NULL_TOKENS), c)


def infer_types(df: DataFrame) -> DataFrame:
    """Type text columns from their non-null values in one aggregate: whole
    numbers become BIGINT, other numbers DOUBLE, True/False BOOLEAN, the rest
    stays text.  Only the per-column counts reach the driver."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return df
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count(v.try_cast("long")).alias(f"l{i}"),
            F.count(v.try_cast("double")).alias(f"d{i}"),
            F.count_if(v.isin("True", "False")).alias(f"b{i}"),
        ]
    row = df.agg(*aggs).first()
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name not in cols:
            out.append(c)
            continue
        i = cols.index(f.name)
        n = row[f"n{i}"]
        if n and row[f"l{i}"] == n:
            c = c.try_cast("long")
        elif n and row[f"d{i}"] == n:
            c = c.try_cast("double")
        elif n and row[f"b{i}"] == n:
            c = c == "True"
        out.append(c.alias(f.name))
    return df.select(*out)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed, quoted CSV with every column as text and null tokens as null.

    Where quoted fields may hold line breaks, records are put together first (see
    :mod:`shiftcast.sources.csv_records`), so that a large file is still read by many tasks.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=multi_line)
    raw = reader.csv(path, header=True)
    if multi_line and raw.columns:
        raw = parse_records(csv_records(spark, path), raw.columns, list(reader.csv(path, header=False).first()), CSV_FORMAT | {"multiLine": True})
    return raw.select(*[_null_tokens(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def _typed(c, dtype: T.DataType):
    """Text as a value of the declared type, null if it isn't one.  Whole numbers may
    end in '.0', as exports write them if their column also has missing values."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(c, dtype)
    if isinstance(dtype, T.IntegralType):
        c = F.regexp_replace(c, r"\.0+$", "")
    return c.try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, schema: str | T.StructType | None = None, multi_line: bool = False, required: Sequence[str] = ()) -> DataFrame:
    """Read a headed, quoted CSV; null tokens become null.

    With a schema its columns are found by name, whatever their order in the
    file; those that the file lacks are null, or an error if they are ``required``.  Without one the columns are typed
    from their values (see :func:`infer_types`), so a numeric column holding 'NA'
    stays numeric.  ``multi_line`` allows quoted line breaks, at the cost of a pass
    that counts quotes.
    """
    text = read_csv_text(spark, path, multi_line)
    if schema is None:
        return infer_types(text)
    fields = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fields
    found = {c.strip("\ufeff ").lower(): F.col(f"`{c}`") for c in text.columns}
    if missing := [c for c in required if c not in found]:
        raise ValueError(f"{path} lacks the columns {missing}")
    return text.select(*[_typed(found.get(f.name.lower(), F.lit(None).cast("string")), f.dataType).alias(f.name) for f in fields])
