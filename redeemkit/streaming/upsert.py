"""A keyed table fed by a streaming aggregation.

Each batch writes the rows it changed, and nothing else, to a folder named after its
number.  Readers take the newest row of each key.  A batch replayed after a failure
replaces only its own folder, so neither a crash nor a replay can touch other rows.
Every so many batches the newest rows are gathered in a snapshot folder, from which
readers go on; one that a crash left unfinished is ignored.  Folders that a snapshot
covers are no longer read, and may be removed while no reader is at work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.session import path_exists

BATCH = "batch"


def upsert(updates: DataFrame, path: str, keys: Sequence[str], batch: int, compact_every: int = 50) -> None:
    """Makes ``updates`` the current rows of their ``keys`` (NULL keys match NULL) as of ``batch``."""
    rows = updates.select(F.struct(*keys).alias("key"), F.struct(*updates.columns).alias("row"))
    rows.write.mode("overwrite").parquet(f"{path}/changes/{BATCH}={batch}")
    if batch and batch % compact_every == 0:
        newest = _newest(updates.sparkSession, path, batch)
        newest.write.mode("overwrite").parquet(f"{path}/snapshots/{BATCH}={batch}")


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches completely written under ``folder``."""
    if not path_exists(spark, folder):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [f.getPath().getName() for f in found]
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{BATCH}=") and path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def _newest(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """(key, row) with the newest row of every key, as of batch ``upto`` if given."""
    within = lambda b: upto is None or b <= upto
    # A snapshot being written anew is not its own source.
    start = max([b for b in _batches(spark, f"{path}/snapshots") if upto is None or b < upto], default=-1)
    parts = [spark.read.parquet(f"{path}/snapshots/{BATCH}={start}").withColumn(BATCH, F.lit(start))] if start >= 0 else []
    changes = [f"{path}/changes/{BATCH}={b}" for b in _batches(spark, f"{path}/changes") if b > start and within(b)]
    if changes:
        parts.append(spark.read.option("basePath", f"{path}/changes").parquet(*changes))
    if not parts:
        raise FileNotFoundError(f"no batch has been written to {path}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("key").agg(F.max_by("row", BATCH).alias("row"))


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every key."""
    return _newest(spark, path).select("row.*")
