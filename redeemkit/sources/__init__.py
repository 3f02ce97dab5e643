"""Reading the coupon tables and writing the exports."""

from redeemkit.sources.csv_io import (
    profile_tables,
    query_views,
    read_inferred_csv,
    read_merchant_summary,
    read_typed_csv,
    write_count_lines,
    write_csv,
    write_single_csv,
)
from redeemkit.sources.tables import load_log, load_table

__all__ = [
    "load_log",
    "load_table",
    "profile_tables",
    "query_views",
    "read_inferred_csv",
    "read_merchant_summary",
    "read_typed_csv",
    "write_count_lines",
    "write_csv",
    "write_single_csv",
]
