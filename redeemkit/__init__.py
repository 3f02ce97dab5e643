"""Coupon-redemption analytics on Spark.

The package turns raw coupon logs (online interactions, offline receipts and
purchases, test receipts and exported merchant summaries) into usage reports,
model features, a redemption model and its scored exports.  Every operator is a
DataFrame-to-DataFrame function built from Spark SQL expressions, so Catalyst
plans, prunes and pushes down the work and no Python runs per row.

Modules:

* ``functions``  column expressions: missing-value tokens, strict number and
  date parsing, exact half-up rounding.
* ``sources``    table loading, CSV readers and writers, raw feed line parsing.
* ``operators``  the analyses, features, model steps, metrics and feed ingest.
* ``plans``      runnable jobs of ``(spark, tables_dir)`` that read the stored
  tables, run the operators and write the exports.
* ``streaming``  Structured Streaming versions of ingest, counts and scoring.
"""

__version__ = "0.1.0"
