"""Written tables cut lineage, and only tables written here are ever dropped."""

import os
import tempfile
from urllib.parse import urlparse

from redeemkit import session


def test_materialize_then_drop(spark):
    df = session.materialize(spark.range(10).toDF("x"), "probe")
    files = df.inputFiles()
    assert df.count() == 10 and files
    folder = os.path.dirname(urlparse(files[0]).path)
    assert os.path.isdir(folder)
    session.drop_written(df)
    assert not os.path.exists(folder)


def test_drop_leaves_other_tables_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="redeemkit-keep-"), "t")
    spark.range(3).write.parquet(path)
    session.drop_written(spark.read.parquet(path))
    assert spark.read.parquet(path).count() == 3


def test_output_dirs_are_fresh(spark):
    assert session.output_dir(spark, "job") != session.output_dir(spark, "job")
