"""End-to-end jobs: each reads the archive tables from a folder and composes operators.

Functions named after a result take ``(spark, tables_dir, ...)`` and return a
lazy DataFrame; functions named ``publish_*`` or ``run_*`` also write outputs.
"""
