"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the stored tables and returns a DataFrame.

Jobs named ``*_report`` and ``*_run`` also write their exports under a fresh
folder (``redeemkit.output.dir`` or the checkpoint folder) and log what they
report.
"""
