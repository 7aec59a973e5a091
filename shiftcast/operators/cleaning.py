"""Generic cleaning of raw exports.

The rules, applied in this order by :func:`clean_table`:

1. normalize column names;
2. drop personal-data columns by name;
3. strip surrounding white space from text, turn null tokens and NaN into null;
4. convert epoch-second columns to UTC timestamps when the whole column passes;
5. collapse rows equal in every column;
6. when ``id`` and ``updated`` exist, keep the newest version per id.

Rules 1-4 are projections.  Rule 4 needs one aggregate over the candidate
columns to decide; that single row is the only thing collected to the driver.
Rules 5 and 6 are aggregations keyed by the whole row and by id.  Rule 6 is
written as a min-of-struct aggregate rather than a window so that a hot key
(for example many null ids) is reduced map-side instead of landing whole in
one task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcast.functions.epoch import EPOCH_MAX_SECONDS, epoch_ntz, epoch_to_utc, numeric_value
from shiftcast.functions.text import NULL_TOKENS, strip_unicode

# Column names treated as personal or sensitive data; removed by exact normalized name.
SENSITIVE_COLUMNS = frozenset(
    {
        "password", "passwords", "api_key", "api_keys", "otp",
        "email", "emails", "email_temp",
        "mobile_phone", "mobile_phone_temp", "phone", "customer_mobile_phone",
        "first_name", "last_name", "customer_name", "contact_name",
        "date_of_birth", "address", "street_address", "latitude", "longitude",
        "store_address", "picture", "logo", "image_1", "image_2", "image_3",
        "image_4", "image_5", "website", "facebook", "instagram",
        "takeaway_link", "delivery_link", "table_booking_link",
        "takeaway_qr_code_link", "delivery_qr_code_link",
        "link", "qr_code", "table_stand", "barcode_scanner_ids",
        "receipt_printer_ids", "payment_terminal_ids",
        "external_id", "nets_mid", "realm", "referral_id", "barcode",
    }
)

# Column names that may hold epoch seconds (besides any name ending in '_time').
EPOCH_COLUMN_NAMES = frozenset(
    {
        "created", "updated", "activated", "start_date_time", "end_date_time",
        "pickup_time", "promise_time", "contract_start", "invoicing_start_date",
        "termination_date", "demo_end",
    }
)

_NON_NAME = re.compile(r"[^a-z0-9]+")


# ---------------------------------------------------------------- rule 1: names


def normalize_column_name(name: str) -> str:
    """Lower-case, turn each run outside a-z0-9 into '_', strip outer '_'.

    Lower-casing comes first, so camel case gets no separator ('firstName'
    becomes 'firstname').
    """
    return _NON_NAME.sub("_", name.lower()).strip("_")


def normalized_names(columns: list[str]) -> list[str]:
    names = [normalize_column_name(c) for c in columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(columns, names):
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both normalize to {clean!r}")
        seen[clean] = raw
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*normalized_names(df.columns))


# ---------------------------------------------------------------- rule 2: personal data


def sensitive_columns(df: DataFrame, extra=()) -> list[str]:
    names = SENSITIVE_COLUMNS | frozenset(extra)
    return [c for c in df.columns if c in names]


def drop_sensitive(df: DataFrame, extra=()) -> DataFrame:
    return df.drop(*sensitive_columns(df, extra))


# ---------------------------------------------------------------- rule 3: text and NaN


def _map_columns(df: DataFrame, pick, fn) -> DataFrame:
    return df.select(
        *[(fn(F.col(f"`{f.name}`")) if pick(f.dataType) else F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields]
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode white space from every text column."""
    return _map_columns(df, lambda t: isinstance(t, T.StringType), strip_unicode)


def normalize_nulls(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn text equal to a null token (case-sensitive) into null."""
    return _map_columns(df, lambda t: isinstance(t, T.StringType), lambda c: F.when(~c.isin(*tokens), c))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating-point NaN into null."""
    return _map_columns(df, lambda t: isinstance(t, (T.DoubleType, T.FloatType)), lambda c: F.when(~F.isnan(c), c))


def clean_values(df: DataFrame) -> DataFrame:
    """Rule 3 in one projection: trim text, null its tokens, NaN to null."""
    return nan_to_null(normalize_nulls(trim_strings(df)))


# ---------------------------------------------------------------- rule 4: epoch columns


def epoch_candidates(df: DataFrame) -> list[str]:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            continue
        if not isinstance(f.dataType, (T.NumericType, T.StringType)):
            continue
        if f.name in EPOCH_COLUMN_NAMES or f.name.endswith("_time"):
            out.append(f.name)
    return out


@dataclass(frozen=True)
class EpochColumnStats:
    column_name: str
    non_null: int
    min_value: float | None
    max_value: float | None

    @property
    def converted(self) -> bool:
        return (
            self.non_null > 0
            and self.min_value is not None
            and self.min_value >= 0
            and self.max_value <= EPOCH_MAX_SECONDS
        )


def epoch_column_stats(df: DataFrame, candidates: list[str] | None = None) -> list[EpochColumnStats]:
    """Statistics of every candidate column (see :func:`table_stats`)."""
    return table_stats(df, candidates)[1]


def table_stats(df: DataFrame, candidates: list[str] | None = None) -> tuple[int, list[EpochColumnStats]]:
    """One aggregate over the table: its rows, and the numeric count, min and max of every candidate column.

    The whole column decides (not a sample), so a single out-of-range value
    anywhere blocks conversion.  Text that is not a number is ignored.
    """
    if candidates is None:
        candidates = epoch_candidates(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(candidates):
        v = numeric_value(F.col(f"`{name}`"), types[name])
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return row["rows"], [EpochColumnStats(name, int(row[f"n{i}"]), row[f"lo{i}"], row[f"hi{i}"]) for i, name in enumerate(candidates)]


def detect_epoch_columns(df: DataFrame) -> list[str]:
    return [s.column_name for s in epoch_column_stats(df) if s.converted]


def convert_epoch_columns(df: DataFrame, columns: list[str], guard: bool = True) -> DataFrame:
    """Replace each listed column by its UTC timestamp (NTZ); other columns unchanged."""
    todo = set(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            (epoch_to_utc(F.col(f"`{c}`"), types[c], guard=guard).alias(c) if c in todo else F.col(f"`{c}`"))
            for c in df.columns
        ]
    )


# ---------------------------------------------------------------- rules 5 and 6: rows


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def _descending_key(c: Column, dtype: T.DataType) -> Column | None:
    """An ascending key that orders like ``c`` descending, or None if no cheap one exists."""
    if isinstance(dtype, T.IntegralType):
        return F.bitwise_not(c.cast("long"))
    if isinstance(dtype, T.TimestampType):
        return F.bitwise_not(F.unix_micros(c))
    if isinstance(dtype, T.TimestampNTZType):
        return F.bitwise_not(F.timestamp_diff("MICROSECOND", epoch_ntz(), c))
    if isinstance(dtype, T.DateType):
        return F.bitwise_not(F.unix_date(c).cast("long"))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return -c
    return None


def latest_version_key(df: DataFrame, version: str) -> list[Column]:
    """Sort key (ascending) of rule 6: newest ``version`` first with nulls last."""
    types = {f.name: f.dataType for f in df.schema.fields}
    v = F.col(f"`{version}`")
    desc = _descending_key(v, types[version])
    if desc is None:
        raise TypeError(f"cannot order version column {version!r} of type {types[version]}")
    return [v.isNull(), desc]


def columns_deciding(columns: list[str], wanted: list[str], key: str = "id", version: str = "updated") -> list[str]:
    """The columns that decide the kept row's values of ``wanted``.

    Ties on ``version`` are broken by the columns in table order, so the kept
    row's value of a column depends only on the columns up to it: reading that
    prefix (plus key and version) gives the same values of ``wanted`` as
    reading the whole row, and lets the scan skip everything after it.
    """
    last = max(columns.index(c) for c in wanted)
    keep = set(columns[: last + 1]) | {key, version}
    return [c for c in columns if c in keep]


def keep_latest(df: DataFrame, key: str = "id", version: str = "updated") -> DataFrame:
    """Keep one row per ``key``: greatest ``version`` (nulls last), ties to the row
    that sorts first by the remaining columns ascending, nulls last.

    Does nothing unless both columns exist.  Null keys form one group.  The
    choice is a ``min`` over a struct of the sort key, so it is deterministic,
    independent of partitioning, and partially aggregated before the shuffle.
    Every column travels once: in its place in the sort key, or behind it if
    it can't be ordered.
    """
    if key not in df.columns or version not in df.columns:
        return df
    others = {f.name: f"v{i}" for i, f in enumerate(df.schema.fields) if f.name != key}
    ordered = [f.name for f in df.schema.fields if f.name in others and f.name != version and _orderable(f.dataType)]
    fields = [part.alias(f"k{i}") for i, part in enumerate(latest_version_key(df, version))]
    for name in ordered:
        fields += [F.col(f"`{name}`").isNull().alias(f"n{others[name]}"), F.col(f"`{name}`").alias(others[name])]
    fields += [F.col(f"`{name}`").alias(v) for name, v in others.items() if name not in ordered]
    # The key comes from the grouping column itself, so the result stays known
    # to be hash-partitioned by it and a later join or aggregate on the key
    # needs no second shuffle.
    return df.groupBy(F.col(f"`{key}`").alias(key)).agg(F.min(F.struct(*fields)).alias("_best")).select(
        *[F.col(f"`{key}`") if c == key else F.col(f"_best.{others[c]}").alias(c) for c in df.columns]
    )


# ---------------------------------------------------------------- the whole table


@dataclass
class CleanPlan:
    """The projection part of cleaning (rules 1-4) and what it decided."""

    raw_columns: list[str]
    prepared: DataFrame  # after rules 1-4
    dropped_columns: list[str] = field(default_factory=list)
    converted_columns: list[str] = field(default_factory=list)
    rows: int | None = None  # of the raw table, where its columns were tested


def prepare_table(df: DataFrame, extra_sensitive=(), epoch_columns: list[str] | None = None) -> CleanPlan:
    """Apply rules 1-4.  ``epoch_columns`` overrides the whole-column test when given."""
    named = normalize_columns(df)
    dropped = sensitive_columns(named, extra_sensitive)
    kept = clean_values(named.drop(*dropped))
    rows = None
    if epoch_columns is None:
        rows, stats = table_stats(kept)
        epoch_columns = [s.column_name for s in stats if s.converted]
    converted = [c for c in epoch_columns if c in kept.columns]
    prepared = convert_epoch_columns(kept, converted, guard=False)
    return CleanPlan(list(df.columns), prepared, sorted(dropped), sorted(converted), rows)


def finish_table(prepared: DataFrame, key: str = "id", version: str = "updated") -> DataFrame:
    """Apply rules 5 and 6.

    When rule 6 applies, rule 5 is implied: exact copies share every sort-key
    field, so keeping the first row per id already drops them.  One shuffle on
    id then does both.
    """
    if key in prepared.columns and version in prepared.columns:
        return keep_latest(prepared, key, version)
    return drop_duplicate_rows(prepared)


def clean_table(df: DataFrame, extra_sensitive=(), epoch_columns: list[str] | None = None) -> DataFrame:
    """Rules 1-6 in order."""
    return finish_table(prepare_table(df, extra_sensitive, epoch_columns).prepared)
