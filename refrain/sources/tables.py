"""Typed Parquet inputs and hand-offs between stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refrain.schemas import CONTEST_FACTS, INPUTS


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw input table ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_contest_facts(spark: SparkSession, base: str) -> DataFrame:
    """The contests without the texts of their lyrics.

    Functions over whole contestants keep the optimizer from leaving unused fields
    out of the scan, so reports that show no texts declare a schema without them.
    """
    return spark.read.schema(CONTEST_FACTS).parquet(f"{base.rstrip('/')}/contests.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a typed hand-off table, replacing what a previous run wrote there.

    The file committer only publishes the output when the job commits, so a
    failed or restarted run never leaves half a table behind.
    """
    if partition_by:
        # Rebalancing on the partition columns gives each partition value few
        # files; adaptive execution splits a value that holds many rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a hand-off table back with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer splits than cores.

    A few large row groups give a few tasks; per-row heavy work (array
    functions over nested documents) then runs on a handful of cores. When the
    input already has enough splits, this is a no-op and adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
