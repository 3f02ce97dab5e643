"""Splitting the raw lines of the daily online CSV files into fields.

The rules: one trailing carriage return is removed; fields are separated by
commas outside double quotes (a quote opens or closes a quoted run); a field
enclosed in double quotes loses them and ``""`` inside stands for one quote;
an empty field, quoted or not, is NULL.  Everything else is kept verbatim.

The split is a single regular expression per line on the JVM: a comma is a
separator exactly when an even number of quotes precedes it, which is tested
by counting the quotes after it against the line's total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AFTER_EVEN = r'(?:[^"]*+"[^"]*+")*+[^"]*+\z'
#: A comma followed by an even number of quotes (lines with an even total).
_SEP_EVEN_TOTAL = r",(?=" + _AFTER_EVEN + ")"
#: A comma followed by an odd number of quotes (lines with an odd total).
_SEP_ODD_TOTAL = r',(?=[^"]*+"' + _AFTER_EVEN + ")"

#: The header line every file starts with.
FEED_HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"

BOM = "\ufeff"



def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def raw_fields(line: Column) -> Column:
    """The line's fields, quotes still in place, split at commas outside quotes."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.when(quotes == 0, F.split(line, ",", -1)).when(
        quotes % 2 == 0, F.split(line, _SEP_EVEN_TOTAL, -1)
    ).otherwise(F.split(line, _SEP_ODD_TOTAL, -1))


def clean_field(f: Column) -> Column:
    """A raw field unquoted; NULL when empty, quoted or not."""
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(f)
    return F.when(value != "", value)


def clean_fields(fields: Column) -> Column:
    return F.transform(fields, clean_field)
