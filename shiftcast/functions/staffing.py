"""Staffing policy and the rounding and clamping rules that turn orders into staff."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StaffingPolicy:
    """How many orders one staff member handles per hour, and the staff bounds.

    Bounds given in the wrong order are swapped, as a clip with reversed bounds
    would do; ``orders_per_staff`` must be at least 1.
    """

    orders_per_staff: int = 8
    min_staff: int = 2
    max_staff: int = 15
    cost_per_staff_hour: int = 15

    def __post_init__(self):
        if self.orders_per_staff < 1:
            raise ValueError("orders_per_staff must be at least 1")

    @property
    def lo(self) -> int:
        return min(self.min_staff, self.max_staff)

    @property
    def hi(self) -> int:
        return max(self.min_staff, self.max_staff)


DEFAULT_POLICY = StaffingPolicy()


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def clamp(x, lo, hi) -> Column:
    """min(max(x, lo), hi), keeping a null input null (greatest/least skip nulls)."""
    x = _c(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, _c(lo)), _c(hi)))


def staff_for_orders(orders, orders_per_staff=8, lo=2, hi=15) -> Column:
    """ceil(orders / orders_per_staff) clamped to [lo, hi], as an int."""
    need = F.ceil(_c(orders).cast("double") / _c(orders_per_staff).cast("double"))
    return clamp(need, lo, hi).cast("int")


def policy_staff(orders, policy: StaffingPolicy = DEFAULT_POLICY) -> Column:
    return staff_for_orders(orders, policy.orders_per_staff, policy.lo, policy.hi)


def round_half_even(x, digits: int = 0) -> Column:
    """Round half to even on the double value (2.25 -> 2.2 at one decimal, 2.5 -> 2)."""
    x = _c(x).cast("double")
    if digits == 0:
        return F.rint(x)
    scale = float(10**digits)
    return F.rint(x * scale) / scale


def round_half_up(x, digits: int = 0) -> Column:
    """Round half up: floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10**digits)
    return F.floor(_c(x).cast("double") * scale + 0.5) / scale


def truncate_to_long(x) -> Column:
    """Drop the fraction (toward zero), as an integer conversion does."""
    return _c(x).cast("long")
