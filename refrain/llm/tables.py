"""Hand-offs between the steps of an operator, in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refrain.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the folder all executors share and read it back.

    Cuts the lineage: what follows never recomputes the steps before, and a
    lost executor loses nothing.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
