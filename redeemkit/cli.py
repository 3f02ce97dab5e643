"""Run one job from the command line, e.g. under spark-submit.

    spark-submit redeemkit/cli.py coupon_usage_report hdfs:///data/coupons --output-dir hdfs:///out/usage
    python -m redeemkit.cli top_coupons /data/coupons --show 10
    python -m redeemkit.cli training_features /data/coupons --save /data/features/training

The session comes from the launcher (``getOrCreate``), so cluster settings,
including ``spark.checkpoint.dir``, are those given to spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from redeemkit.plans import customers, feed, features, journeys, model, offline, online, summary, views

MODULES = (online, offline, customers, journeys, summary, features, model, feed, views)


def jobs() -> dict:
    """Every job of ``redeemkit.plans`` taking ``(spark, tables_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_table = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if fn.__module__ == module.__name__ and not name.startswith("_") and returns_table:
                if list(sig.parameters)[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run a coupon analytics job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding online_records.parquet, offline_records.parquet, ...")
    parser.add_argument("--output-dir", help="where report and run jobs write their exports")
    parser.add_argument("--save", help="write the job's result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName(f"redeemkit {args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {"output_dir": args.output_dir} if args.output_dir and "output_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
