"""Transaction ingestion, data-quality validation and sales analytics on Spark.

Every public function takes and returns Spark DataFrames (or starts a
Structured Streaming query); the caller owns the ``SparkSession``.

Subpackages
-----------
functions   Column expressions shared by all jobs (number parsing, epoch
            times, address normal forms, JSON row width).
sources     Readers and writers: files, the partitioned Parquet lake,
            catalog tables, sized writes and compaction.
operators   DataFrame-to-DataFrame building blocks: projections, latest
            row per key, top-k, quality rules, landing bookkeeping,
            profiling, sketches, graph and learning operators.
plans       Ready-made jobs: each takes ``(spark, data_dir)``, reads the
            named Parquet tables under ``data_dir`` and returns the result.
streaming   Structured Streaming versions of the load and of the running
            aggregates, with checkpointed, replay-safe sinks.
"""

__version__ = "0.1.0"
