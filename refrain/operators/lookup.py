"""Joins against lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it holds at most this many rows; above
# it the join falls back to a shuffled sort-merge join.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs one small job over the lookup side only; the rows never
    reach the driver.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def decode(df: DataFrame, code: str, lookup: DataFrame, out: str,
           missing: str | None = "??", key: str = "code", value: str = "name",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Code -> name, matched ignoring case; unknown codes pass through, NULL gives ``missing``.

    ``lookup`` is deduplicated on the upper-cased code first (smallest name
    wins), so a lookup with case variants can never fan rows out.
    """
    names = (
        lookup.where(F.col(key).isNotNull())
        .groupBy(F.upper(F.col(key)).alias("_lookup_code"))
        .agg(F.min(value).alias("_lookup_name"))
    )
    joined = df.join(small_side(names, max_rows),
                     F.upper(df[code]) == F.col("_lookup_code"), "left")
    resolved: Column = F.coalesce(F.col("_lookup_name"), df[code])
    if missing is not None:
        resolved = F.coalesce(resolved, F.lit(missing))
    return joined.withColumn(out, resolved).drop("_lookup_code", "_lookup_name")
