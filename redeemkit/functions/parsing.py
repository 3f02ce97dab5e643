"""Strict text-to-number and text-to-date parsing, and exact rounding.

Spark's casts are more lenient than the rules of the coupon logs (they accept
``'1d'`` as a double, for one) and raise under ANSI mode.  Each parser here
first checks the text against the accepted grammar with a regular expression,
then casts with ``try_cast``, so malformed input becomes NULL and never fails a
task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Optionally signed ASCII digits with surrounding white space.
INT_TEXT = r"^\s*[+-]?[0-9]+\s*\z"

#: Optionally signed ASCII digits and nothing else.
COUNT_TEXT = r"^[+-]?[0-9]+\z"

#: Decimal or scientific notation, as a float literal without white space.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Exactly eight ASCII digits, the shape of a yyyyMMdd date.
DATE_TEXT = r"^[0-9]{8}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: White space ignored around numbers: the ASCII characters matched by ``\s``.
WHITE_SPACE = " \t\n\r\f\u000b"

#: Words Python-style float parsing accepts besides digits, in lower case.
FLOAT_WORDS = ("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def _strip_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def loose_int(c) -> Column:
    """Text read as a BIGINT: optional sign, ASCII digits, surrounding white space ignored."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), _strip_ws(c).try_cast("bigint"))


def loose_whole(c) -> Column:
    """``loose_int`` for numbers of up to 38 digits, as a DECIMAL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), _strip_ws(c).try_cast("decimal(38,0)"))


def strict_count(c) -> Column:
    """Text read as a BIGINT only when it is an optionally signed run of ASCII digits."""
    c = _col(c)
    return F.when(c.rlike(COUNT_TEXT), c.try_cast("bigint"))


def digits_int(c) -> Column:
    """``loose_int`` for fields that must also be exactly eight characters long."""
    c = _col(c)
    return F.when(F.length(c) == 8, loose_int(c))


def loose_double(c) -> Column:
    """Text read as a DOUBLE, surrounding white space ignored, else NULL.

    Accepts decimal and scientific notation and the words ``nan``, ``inf`` and
    ``infinity`` in any case, optionally signed; Spark's own cast, which also
    takes forms such as ``'1d'``, only runs on text that passed this check.
    """
    s = _strip_ws(_col(c))
    low = F.lower(s)
    return (
        F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))
        .when(low.isin(*FLOAT_WORDS[:3]), F.lit(float("nan")))
        .when(low.isin(*FLOAT_WORDS[3:]), low.try_cast("double"))
    )


def valid_date(c) -> Column:
    """The DATE of exactly eight ASCII digits forming a real yyyyMMdd day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyyMMdd"))


def half_up_ratio(numerator, denominator, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Works on the integers so that ties such as 57/800 = 0.07125 round up to
    0.0713 exactly, where rounding the double can land on either side.  NULL
    when the denominator is not above 0.
    """
    n = _col(numerator).cast("bigint").cast("decimal(38,0)")
    d = _col(denominator).cast("bigint").cast("decimal(38,0)")
    scale = 10**places
    twice, scaled = d * 2, F.abs(n) * (2 * scale) + d
    whole = ((scaled - F.pmod(scaled, twice)) / twice).cast("double")
    # Adding zero turns a negative zero into zero.
    return F.when(d > 0, F.signum(n.cast("double")) * whole / F.lit(float(scale)) + F.lit(0.0))
