"""Calendar parts, business-hour flags and shift labels.

All values come from a UTC calendar date and an hour of day, so none of them
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shift bounds (inclusive hours); every other hour is Night.
MORNING_HOURS = (6, 11)
AFTERNOON_HOURS = (12, 16)
EVENING_HOURS = (17, 21)
NIGHT_HOURS = (22, 23)
# Business windows used as model flags and alert rules (inclusive hours).
LUNCH_HOURS = (11, 14)
DINNER_HOURS = (18, 21)
# The planned day runs from 6:00 to the last slot starting at 23:00.
PLANNED_HOURS = (6, 23)

SHIFT_ORDER = ("Morning", "Afternoon", "Evening", "Night")

MODEL_FEATURES = (
    "place_id",
    "hour",
    "day_of_week",
    "day_of_month",
    "month",
    "week_of_year",
    "is_weekend",
    "is_lunch",
    "is_dinner",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(date) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(date)).cast("int")


def day_name(date) -> Column:
    """English day name, e.g. 'Saturday'."""
    return F.date_format(_col(date), "EEEE")


def day_abbrev(date) -> Column:
    """English three-letter day name, e.g. 'Sat'."""
    return F.date_format(_col(date), "EEE")


def in_hours(hour, bounds: tuple[int, int]) -> Column:
    return _col(hour).between(bounds[0], bounds[1])


def shift_of(hour) -> Column:
    h = _col(hour)
    return (
        F.when(in_hours(h, MORNING_HOURS), "Morning")
        .when(in_hours(h, AFTERNOON_HOURS), "Afternoon")
        .when(in_hours(h, EVENING_HOURS), "Evening")
        .otherwise("Night")
    )


def shift_rank(shift) -> Column:
    """1 Morning, 2 Afternoon, 3 Evening, 4 Night."""
    s = _col(shift)
    expr = F.when(s == SHIFT_ORDER[0], 1)
    for i, name in enumerate(SHIFT_ORDER[1:], start=2):
        expr = expr.when(s == name, i)
    return expr.cast("int")


def with_calendar_features(df: DataFrame, date: str = "date", hour: str = "hour") -> DataFrame:
    """Add the calendar parts and business flags the forecast model reads.

    Written as SQL expressions: one parse per column instead of a chain of
    column-building calls.
    """
    d, h = f"`{date}`", f"`{hour}`"
    return df.withColumns(
        {
            "day_of_week": F.expr(f"CAST(weekday({d}) AS INT)"),
            "day_of_month": F.expr(f"CAST(dayofmonth({d}) AS INT)"),
            "month": F.expr(f"CAST(month({d}) AS INT)"),
            "week_of_year": F.expr(f"CAST(weekofyear({d}) AS INT)"),
            "is_weekend": F.expr(f"CAST(weekday({d}) >= 5 AS INT)"),
            "is_lunch": F.expr(f"CAST({h} BETWEEN {LUNCH_HOURS[0]} AND {LUNCH_HOURS[1]} AS INT)"),
            "is_dinner": F.expr(f"CAST({h} BETWEEN {DINNER_HOURS[0]} AND {DINNER_HOURS[1]} AS INT)"),
        }
    )


def slot_start(date, hour) -> Column:
    """The slot's start as a zone-free timestamp: the date at 00:00 plus the hour."""
    return F.timestamp_add("HOUR", _col(hour), _col(date).cast("timestamp_ntz"))


def yyyymmdd(date) -> Column:
    return F.date_format(_col(date), "yyyyMMdd")
