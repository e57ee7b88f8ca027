"""Small relational building blocks shared by the jobs.

Each is a plain ``DataFrame -> DataFrame`` function meant for ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, renames: Mapping[str, str] | None = None,
            keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Rename, then keep (in the given order) or drop columns by name."""
    out = df.withColumnsRenamed(dict(renames or {}))
    if keep is not None:
        out = out.select(*[F.col(f"`{c}`") for c in keep])
    return out.drop(*drop)


def quoted(name: str) -> str:
    """A column name that may hold dots, ready for ``col``."""
    return "`" + name.replace("`", "``") + "`"


def order_columns(df: DataFrame, main: Sequence[str], optional: Sequence[str] = (),
                  tail: Sequence[str] = (), channels: Sequence[str] = ("Jury", "Televote")) -> DataFrame:
    """Main columns, present optional ones, the rest sorted, then ``tail``.

    The rest sorts by name without its channel suffix, and within one name the
    channels keep the order given (so ``X Jury`` precedes ``X Televote``).
    """
    present = set(df.columns)
    first = [c for c in main if c in present] + [c for c in optional if c in present]
    last = [c for c in tail if c in present]
    rest = [c for c in df.columns if c not in set(first) | set(last)]

    def key(c: str) -> tuple[str, int]:
        for i, ch in enumerate(channels):
            if c.endswith(f" {ch}"):
                return c[: -len(ch) - 1], i
        return c, -1

    return df.select(*[F.col(f"`{c}`") for c in first + sorted(rest, key=key) + last])


def in_round(df: DataFrame, name: str, column: str = "round") -> DataFrame:
    """Rows of one round, matched ignoring case."""
    return df.where(F.lower(F.col(column)) == name.lower())


def finalists(df: DataFrame, place: str = "place_final") -> DataFrame:
    """Rows with a final place."""
    return df.where(F.col(place).isNotNull())


def vote_channels(votes: DataFrame, keys: Sequence[str],
                  channels: Mapping[str, str] | None = None) -> DataFrame:
    """Unpivot channel point columns to ``(channel, points)`` rows; NULLs go, zeros stay."""
    channels = dict(channels or {"Jury": "jury_points", "Televote": "tele_points"})
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("channel"), F.col(col).cast("double").alias("points"))
        for name, col in channels.items()
    ])).alias("_cell")
    return votes.select(*keys, cells).select(*keys, "_cell.channel", "_cell.points") \
        .where(F.col("points").isNotNull())


def typed_rows(df: DataFrame, year: str = "year", place: str = "place") -> DataFrame:
    """Parse text year and place columns of a CSV hand-off.

    An empty place is NULL; a year that is not an integer, or a non-empty
    place that is not an integer (such as ``1.0``), drops the row.
    """
    def as_int(c: Column) -> Column:
        return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("int"))

    y, p = as_int(F.col(year)), as_int(F.col(place))
    blank = F.col(place).isNull() | (F.col(place) == "")
    return (
        df.withColumns({"_y": y, "_p": p})
        .where(F.col("_y").isNotNull() & (blank | F.col("_p").isNotNull()))
        .withColumns({year: F.col("_y"), place: F.col("_p")})
        .drop("_y", "_p")
    )


def has_text(df: DataFrame, column: str, sentinel: str | None = None, trim: bool = False) -> DataFrame:
    """Rows whose text is not NULL, not empty and not the sentinel."""
    value = F.col(column)
    if trim:
        value = F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
    cond = value.isNotNull() & (value != "")
    if sentinel is not None:
        cond = cond & (value != sentinel)
    return df.where(cond)


def fill_missing(df: DataFrame, value, columns: Sequence[str]) -> DataFrame:
    """Constant imputation of NULLs in the given columns."""
    return df.na.fill(value, list(columns))


def normalize_labels(df: DataFrame, column: str, aliases: Iterable[str], target: str) -> DataFrame:
    """Whole-value replacement of alias spellings by ``target``."""
    aliases = list(aliases)
    return df.withColumn(column, F.when(F.col(column).isin(aliases), F.lit(target)).otherwise(F.col(column)))


def append_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns missing on one side are NULL."""
    return a.unionByName(b, allowMissingColumns=True)


def combine_channels(jury: DataFrame, televote: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two wide matrices on ``keys``; gaps become 0."""
    joined = jury.join(televote, list(keys), "full")
    values = [c for c in joined.columns if c not in keys]
    return joined.na.fill(0, values)


def name_voters(votes: DataFrame, names: DataFrame, code: str = "from_country_id") -> DataFrame:
    """Attach the voter name of each code (NULL when unknown)."""
    lookup = names.select(F.col("code").alias("_code"), F.col("name").alias("voter"))
    return votes.join(lookup, F.col(code) == F.col("_code"), "left").drop("_code")


def attach_results(entries: DataFrame, results: DataFrame, keys: Sequence[str] = ("contest_id", "entry_id")) -> DataFrame:
    """Left join of results; entries without one keep NULL result columns."""
    return entries.join(results, list(keys), "left")
