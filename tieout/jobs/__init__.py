"""Prebuilt jobs for a card issuer's migration from a legacy system to a target system.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table,
and returns a DataFrame. Jobs that write output also take an ``output_dir``. Rerunning with the
same directory resumes or overwrites the previous output. If it is omitted, the job writes to a new
directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB reference queries, which the
tests use to validate the job results.
"""
