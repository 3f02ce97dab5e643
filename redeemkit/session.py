"""Session-level settings the jobs read: checkpoint and output folders."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

#: Session setting naming the folder under which jobs write their exports.
OUTPUT_DIR_CONF = "redeemkit.output.dir"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder the SparkContext already has, else ``spark.checkpoint.dir``, else
    a folder in the session's warehouse, which executors share as they share its tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``'s exports.

    It lies under the session setting ``redeemkit.output.dir`` when given,
    else under the checkpoint folder, so every executor can reach it.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark).rstrip("/") + "/exports"
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


#: Tables written by ``materialize`` in this process; only these may be dropped.
_WRITTEN: set[str] = set()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table under the checkpoint folder and read back.

    Cuts the lineage like ``checkpoint()`` in a single columnar pass: later
    reads, and tasks re-run after an executor is lost, see exactly these rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _WRITTEN.add(path)
    return spark.read.parquet(path)


def drop_written(df: DataFrame) -> None:
    """Deletes the table behind a DataFrame returned by ``materialize`` in this process.

    Anything else is left alone.  Call it only when no result still reads the table.
    """
    spark = df.sparkSession
    read = [urlparse(f).path for f in df.inputFiles()]
    for path in [p for p in _WRITTEN if any(f.startswith(urlparse(p).path.rstrip("/") + "/") for f in read)]:
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        _WRITTEN.discard(path)
