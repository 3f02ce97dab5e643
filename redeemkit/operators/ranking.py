"""Ordering, top-k and global ranks without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.session import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank`` as the first column.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its k
    best, the driver merges at most k per task), so only k rows ever meet in
    one place.  With ``k=None`` every row is ranked with ``global_rank``.
    """
    if k is None:
        return global_rank(df, order, rank)
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *df.columns).orderBy(rank)


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order`` added as ``rank``.

    A window without a partition would pull all rows into one task.  Instead
    the rows are range-partitioned and sorted, and each task records its
    partition index and every row's position in it; these are written out once
    with the rows, so later reads and re-run tasks see the same values.  A row's
    rank is its position plus the sizes of all earlier partitions.  Only the
    per-partition sizes, one row per partition, are broadcast.
    """
    tagged = _placed(df, order)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return ranked.select(*df.columns, rank)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position, by ``order``, among the rows of equal ``keys`` (never NULL).

    A window over the keys would pull all rows of a hot key into one task.  Here a hot
    key spreads over many sorted partitions, each of which learns only how many rows
    of the key lie in earlier ones.
    """
    tagged = _placed(df, [*map(F.col, keys), *order])
    pieces = tagged.groupBy("_part", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_size")
    starts = pieces.select("_part", *keys, (earlier - F.col("_first") + 1).alias("_start"))
    return tagged.join(starts, ["_part", *keys]).select(*df.columns, (F.col("_start") + F.col("_pos")).alias(rank))


def _placed(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted and written once, each row with its partition (``_part``) and its position there (``_pos``)."""
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return materialize(df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), position.alias("_pos")), "ranked")
