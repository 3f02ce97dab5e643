"""Column expressions shared by the operators; all are native Spark SQL."""

from redeemkit.functions.parsing import (
    digits_int,
    half_up_ratio,
    loose_int,
    loose_whole,
    loose_double,
    strict_count,
    valid_date,
)
from redeemkit.functions.tokens import (
    COUPON_ABSENT,
    DATE_ABSENT,
    PHASE_COUPON_ABSENT,
    is_missing,
    is_present,
    null_if_missing,
)

__all__ = [
    "COUPON_ABSENT",
    "DATE_ABSENT",
    "PHASE_COUPON_ABSENT",
    "digits_int",
    "half_up_ratio",
    "is_missing",
    "is_present",
    "loose_double",
    "loose_int",
    "loose_whole",
    "null_if_missing",
    "strict_count",
    "valid_date",
]
