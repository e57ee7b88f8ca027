"""refrain: contest and lyric analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- declared-schema readers and writers (Parquet, CSV, JSON, HTML tables)
* ``functions`` -- Column expressions (tokeniser, previews, path parsing, dates)
* ``operators`` -- DataFrame -> DataFrame building blocks (keep-last, ranking, lookups, graphs)
* ``plans``     -- the end-to-end jobs, each callable as ``job(spark, base_dir)``
* ``streaming`` -- incremental jobs built on Structured Streaming and versioned tables
"""

__version__ = "0.1.0"
