"""Model features of the offline logs.

Two modes:

* ``"reference"`` reproduces the established feature definitions exactly,
  including their known oddities: a two-part discount ``a:b`` yields ``b``
  itself, the label subtracts ``yyyyMMdd`` integers (31 January to 1 February
  is 70 steps), and the weekday depends only on the day of the month.
* ``"corrected"`` puts discounts on one scale (fraction saved), uses calendar
  days and true ISO weekdays, and types both colon forms as spend-threshold
  coupons.

Every feature is a native column expression.  ``build_features`` parses each
text field once per row in one projection (discount parts, numbers, receipt
and use dates) and derives every feature from those parsed columns in the
next, so nothing is parsed twice inside CASE branches; both projections run in
the scan's generated code.  The single-feature column functions compute one
feature straight from the text, for use in other expressions; a test keeps the
two forms in agreement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.functions import digits_int, loose_double, loose_int, loose_whole, valid_date
from redeemkit.schemas import MODEL_INPUTS

MODES = ("reference", "corrected")

#: Distance standing for "unknown".
UNKNOWN_DISTANCE = 11.0

#: Days after receipt within which a use counts as a redemption.
HORIZON_DAYS = 15


def _mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _positive(x: Column) -> Column:
    return (x > 0) & ~F.isnan(x)


def discount_rate_num(discount="Discount_rate", mode: str = "reference") -> Column:
    """The numeric discount parsed from its text."""
    raw = _col(discount)
    parts = F.split(raw, ":", -1)
    n_parts = F.size(parts)
    first, second = loose_double(F.get(parts, 0)), loose_double(F.get(parts, 1))
    ratio = F.when(_positive(first) & second.isNotNull(), F.try_divide(second, first))
    missing = raw.isNull() | raw.isin("null", "")
    if _mode(mode) == "reference":
        colon = F.when(n_parts == 2, second).when(n_parts == 3, ratio)
        plain = loose_double(raw)
    else:
        colon = F.when(n_parts.isin(2, 3), ratio)
        rate = loose_double(raw)
        plain = F.when((rate >= 0) & (rate <= 1) & ~F.isnan(rate), F.lit(1.0) - rate)
    return F.when(missing, F.lit(None).cast("double")).when(raw.contains(":"), colon).otherwise(plain)


def distance_num(distance="Distance") -> Column:
    """The distance as a double, 11.0 when missing or unreadable; no range check."""
    return F.coalesce(loose_double(_col(distance)), F.lit(UNKNOWN_DISTANCE))


def redemption_label(received="Date_received", used="Date", mode: str = "reference", horizon: int = HORIZON_DAYS) -> Column:
    """1 when the coupon was used 0 to ``horizon`` days (reference: integer date steps) after receipt, else 0."""
    if _mode(mode) == "reference":
        gap = F.try_subtract(loose_whole(_col(used)), loose_whole(_col(received)))
    else:
        gap = F.datediff(valid_date(_col(used)), valid_date(_col(received)))
    return F.when(gap.between(0, horizon), 1).otherwise(0).cast("int")


def receipt_month(received="Date_received", mode: str = "reference") -> Column:
    """Month of receipt: digits 5-6 of an 8-character integer (reference) or the calendar month."""
    if _mode(mode) == "reference":
        n = digits_int(_col(received))
        return F.floor(F.pmod(n, F.lit(10000)) / 100).cast("int")
    return F.month(valid_date(_col(received))).cast("int")


def receipt_weekday(received="Date_received", mode: str = "reference") -> Column:
    """Weekday 1-7: (day of month mod 7) + 1 (reference) or the ISO weekday, Monday 1."""
    if _mode(mode) == "reference":
        n = digits_int(_col(received))
        return (F.pmod(F.pmod(n, F.lit(100)), F.lit(7)) + 1).cast("int")
    return (F.weekday(valid_date(_col(received))) + 1).cast("int")


def weekend_flag(received="Date_received", mode: str = "reference") -> Column:
    """1 when the weekday is 6 or 7, else 0, also when unknown."""
    return F.when(receipt_weekday(received, mode).isin(6, 7), 1).otherwise(0).cast("int")


def year_end_flag(received="Date_received", mode: str = "reference") -> Column:
    """1 when the month is 11 or 12, else 0, also when unknown."""
    return F.when(receipt_month(received, mode).isin(11, 12), 1).otherwise(0).cast("int")


def coupon_type(discount="Discount_rate", mode: str = "reference") -> Column:
    """0 no coupon, 1 rate, 2 spend threshold, NULL for more than three colon parts."""
    raw = _col(discount)
    n_parts = F.size(F.split(raw, ":", -1))
    if _mode(mode) == "reference":
        colon = F.when(n_parts == 2, 1).when(n_parts == 3, 2)
    else:
        colon = F.when(n_parts.isin(2, 3), 2)
    return (
        F.when(raw.isNull() | (raw == "null"), 0).when(raw.contains(":"), colon).otherwise(1).cast("int")
    )


# Staged form: every text field is parsed once, in one projection, and every
# feature is derived from the parsed columns in the next.  Nested parses inside
# CASE branches would otherwise be evaluated again in each branch.

_STAGE = ("_parts", "_plain", "_first", "_second", "_recv_int", "_recv_whole", "_used_whole", "_recv_date", "_used_date")


def _parsed_columns(received: str, used: str | None, discount: str) -> tuple[dict, dict]:
    first = {
        "_parts": F.split(F.col(discount), ":", -1),
        "_plain": loose_double(F.col(discount)),
        "_recv_int": loose_int(F.col(received)),
        "_recv_date": valid_date(F.col(received)),
    }
    if used is not None:
        first["_recv_whole"] = loose_whole(F.col(received))
        first["_used_whole"] = loose_whole(F.col(used))
        first["_used_date"] = valid_date(F.col(used))
    second = {
        "_first": loose_double(F.get(F.col("_parts"), 0)),
        "_second": loose_double(F.get(F.col("_parts"), 1)),
    }
    return first, second


def _staged_features(labelled: bool, mode: str, received: str, discount: str) -> dict[str, Column]:
    raw, n_parts = F.col(discount), F.size(F.col("_parts"))
    first, second, plain = F.col("_first"), F.col("_second"), F.col("_plain")
    missing = raw.isNull() | raw.isin("null", "")
    ratio = F.when(_positive(first) & second.isNotNull(), F.try_divide(second, first))
    if mode == "reference":
        colon = F.when(n_parts == 2, second).when(n_parts == 3, ratio)
        number = plain
        kind = F.when(n_parts == 2, 1).when(n_parts == 3, 2)
        n = F.when(F.length(F.col(received)) == 8, F.col("_recv_int"))
        month = F.floor(F.pmod(n, F.lit(10000)) / 100).cast("int")
        weekday = (F.pmod(F.pmod(n, F.lit(100)), F.lit(7)) + 1).cast("int")
        gap = F.try_subtract(F.col("_used_whole"), F.col("_recv_whole"))
    else:
        colon = F.when(n_parts.isin(2, 3), ratio)
        number = F.when((plain >= 0) & (plain <= 1) & ~F.isnan(plain), F.lit(1.0) - plain)
        kind = F.when(n_parts.isin(2, 3), 2)
        month = F.month(F.col("_recv_date")).cast("int")
        weekday = (F.weekday(F.col("_recv_date")) + 1).cast("int")
        gap = F.datediff(F.col("_used_date"), F.col("_recv_date"))
    cols = {
        "discount_rate_num": F.when(missing, F.lit(None).cast("double")).when(raw.contains(":"), colon).otherwise(number),
        "distance_num": distance_num(),
    }
    if labelled:
        cols["label"] = F.when(gap.between(0, HORIZON_DAYS), 1).otherwise(0).cast("int")
    cols.update(
        {
            "month": month,
            "weekday": weekday,
            "is_weekend": F.when(weekday.isin(6, 7), 1).otherwise(0).cast("int"),
            "is_end_of_year": F.when(month.isin(11, 12), 1).otherwise(0).cast("int"),
            "coupon_type": F.when(raw.isNull() | (raw == "null"), 0)
            .when(raw.contains(":"), kind)
            .otherwise(1)
            .cast("int"),
        }
    )
    return cols


def build_features(df: DataFrame, labelled: bool = True, mode: str = "reference") -> DataFrame:
    """Every input row and column with all features (and the label when ``labelled``) added."""
    _mode(mode)
    first, second = _parsed_columns("Date_received", "Date" if labelled else None, "Discount_rate")
    staged = df.withColumns(first).withColumns(second)
    out = staged.withColumns(_staged_features(labelled, mode, "Date_received", "Discount_rate"))
    return out.drop(*_STAGE)


def with_feature(df: DataFrame, name: str, mode: str = "reference") -> DataFrame:
    """``df`` with one feature column added; the other features are pruned away by the optimizer."""
    return build_features(df, name == "label" or "Date" in df.columns, mode).select(*df.columns, name)


def with_discount(df: DataFrame, mode: str = "reference") -> DataFrame:
    """``df`` with ``discount_rate_num``."""
    return with_feature(df, "discount_rate_num", mode)


def with_distance(df: DataFrame) -> DataFrame:
    """``df`` with ``distance_num``."""
    return with_feature(df, "distance_num")


def with_label(df: DataFrame, mode: str = "reference", horizon: int = HORIZON_DAYS) -> DataFrame:
    """``df`` with ``label``: used 0 to ``horizon`` days (reference: integer date steps) after receipt."""
    return df.withColumn("label", redemption_label(mode=mode, horizon=horizon))


def with_month(df: DataFrame, mode: str = "reference") -> DataFrame:
    """``df`` with the receipt ``month``."""
    return with_feature(df, "month", mode)


def with_weekday(df: DataFrame, mode: str = "reference") -> DataFrame:
    """``df`` with the receipt ``weekday``."""
    return with_feature(df, "weekday", mode)


def with_weekend_flag(df: DataFrame, mode: str = "reference") -> DataFrame:
    """``df`` with ``is_weekend``."""
    return with_feature(df, "is_weekend", mode)


def with_year_end_flag(df: DataFrame, mode: str = "reference") -> DataFrame:
    """``df`` with ``is_end_of_year``."""
    return with_feature(df, "is_end_of_year", mode)


def with_coupon_type(df: DataFrame, mode: str = "reference") -> DataFrame:
    """``df`` with ``coupon_type``."""
    return with_feature(df, "coupon_type", mode)


def fill_features(df: DataFrame, columns=MODEL_INPUTS) -> DataFrame:
    """The model inputs with NULL and NaN replaced by 0; other columns unchanged."""
    return df.fillna(0, subset=list(columns))
