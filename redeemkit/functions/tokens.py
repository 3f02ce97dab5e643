"""Missing-value spellings of the coupon logs.

A log field may say "none" as SQL NULL, as the token ``'null'`` or as the empty
string, and ``'fixed'`` marks a fixed-price deal rather than a coupon.  Which
spellings count as missing depends on the analysis, so each one passes its own
token list; matching is exact, case-sensitive and untrimmed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Coupon_id values meaning "no coupon" in the usage and consumption analyses.
COUPON_ABSENT = ("null", "", "fixed")

#: Date values meaning "not used".
DATE_ABSENT = ("null", "")

#: Coupon_id values meaning "no coupon" in the month-phase analysis, which keeps '' and 'fixed'.
PHASE_COUPON_ABSENT = ("null",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, tokens: Iterable[str]) -> Column:
    """True when the value is NULL or one of ``tokens``; never NULL."""
    c = _col(c)
    return c.isNull() | c.isin(*tuple(tokens))


def is_present(c, tokens: Iterable[str]) -> Column:
    """True when the value is neither NULL nor one of ``tokens``; never NULL."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*tuple(tokens))


def null_if_missing(c, tokens: Iterable[str]) -> Column:
    """The value, or NULL when it is one of ``tokens``."""
    c = _col(c)
    return F.when(~c.isin(*tuple(tokens)), c)
