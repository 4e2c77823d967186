"""Ready-made validation jobs over the landed employee tables.

Each job is a function ``(spark, base_dir)`` that reads the tables it needs
from ``base_dir`` (one Parquet file or folder per table) and returns a lazy
DataFrame. Jobs that write (sinks, incremental loads, streams) write under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""
