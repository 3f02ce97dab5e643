"""CSV readers and writers of the coupon jobs, and SQL over named views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redeemkit import schemas


#: Null token for reading CSV written by Spark: a control character that never
#: occurs in the text.  Unquoted empty fields (how NULL is written) still read
#: as NULL, while quoted empty fields (how '' is written) read as '', so an
#: empty ID and a missing one stay apart.
EXACT_NULL_TOKEN = "\u0001"

#: Writer options that keep white space around values, and write quotes doubled.
_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def has_line_breaks_in_values(spark: SparkSession, path: str) -> bool:
    """Whether a value of the CSV under ``path`` may hold a line break; one parallel pass over its lines.

    A line break inside a quoted value leaves an odd number of quotes on its line.  A carriage
    return anywhere but at the end of a line counts as a line break too.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | F.rtrim(line, F.lit("\r")).contains("\r") | line.endswith("\r\r")
    return bool(spark.read.text(path, lineSep="\n").agg(F.bool_or(broken)).first()[0])


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    keep_empty_strings: bool = False,
    multi_line: bool | None = None,
    **options: str,
) -> DataFrame:
    """A CSV read with a fixed schema bound to the fields by position.

    Values come back as the writers here wrote them, line breaks included.  Only files without
    line breaks in their values can be split, so that many tasks read one file.  ``multi_line``
    says whether there are any; by default a first pass over the lines finds out.  With
    ``keep_empty_strings`` a quoted empty field reads as '' rather than NULL.
    """
    if keep_empty_strings:
        options["nullValue"] = EXACT_NULL_TOKEN
    if multi_line is None:
        multi_line = has_line_breaks_in_values(spark, path)
    return spark.read.csv(path, schema=schema, header=header, enforceSchema=True, escape='"', multiLine=multi_line, **options)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV whose column types are inferred from the data (one extra scan)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_merchant_summary(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A saved merchant summary with its four-column schema and integer counts.

    The merchant job writes the summary without a header, so the default reads
    every line as data and keeps the first merchant.  A NULL Merchant_id and an
    empty one come back apart.  Lines end as Spark writes them: without a header,
    a carriage return in the first ID would otherwise be taken for the line's end.
    """
    return read_typed_csv(spark, path, schemas.SUMMARY_SCHEMA, header=header, keep_empty_strings=True, lineSep="\n")


def write_count_lines(df: DataFrame, path: str, key: str, count: str) -> None:
    """One ``key,count`` text line per row, in the row order of ``df``.

    Fails, writing nothing, when ``path`` already exists.
    """
    line = F.concat_ws(",", F.col(key), F.col(count).cast("string")).alias("value")
    df.select(line).write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """A folder of CSV parts written in parallel, replacing earlier output."""
    df.write.mode("overwrite").csv(path, header=header, **_EXACT)


def write_single_csv(df: DataFrame, path: str) -> None:
    """A folder holding exactly one headed CSV part, replacing earlier output.

    The rows are computed in parallel and only the final write runs in one
    task; use ``write_csv`` for exports too large for a single file.
    """
    df.repartition(1).write.mode("overwrite").csv(path, header=True, **_EXACT)


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Names each table as a session view and runs ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def profile_tables(**tables: DataFrame) -> DataFrame:
    """Row count and column names of each table, one row per table."""
    rows = []
    for name, df in tables.items():
        columns: Column = F.array(*[F.lit(c) for c in df.columns])
        rows.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", columns.alias("columns")
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
