"""Incremental feeds: descriptor documents, the vote feed and scoreboard fetches.

Each job is a Structured Streaming query whose ``foreachBatch`` writes are
idempotent per batch id:

* progress (which input files were read) lives in the query's checkpoint,
  so a restart continues after the last committed batch;
* a batch's output goes to a folder or table version named after its batch
  id and is recomputed from the state *before* that batch, so a batch that
  is replayed after a crash produces the same output instead of a second
  copy.

Only bounded per-batch work runs in each trigger; history is read from the
written tables, never held in memory state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from refrain.plans.audio import FEATURE_COLUMNS, features_of, with_document
from refrain.plans.scoreboards import (
    PARSED_SCHEMA,
    latest_by_url,
    latest_parsed,
    parse_scoreboard_batches,
    published_points,
)
from refrain.schemas import AUDIO_FEATURES
from refrain.streaming.versioned import KeyedTable


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _batches_before(spark: SparkSession, root: str, schema: StructType, batch_id: int) -> DataFrame:
    """Rows of all committed ``batch=<n>`` folders under ``root`` with ``n < batch_id``."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    done = [v for v in _committed_batches(spark, root) if v < batch_id]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/batch={v}" for v in done]) \
        .select(*schema.fieldNames())


def _committed_batches(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every committed batch folder under ``root`` as one table."""
    return _batches_before(spark, root, schema, batch_id=1 << 62)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/batch={batch_id}")


# Descriptor documents -------------------------------------------------------

QUARANTINE_SCHEMA = "path string, modified_at timestamp_ntz"


def start_feature_ingest(documents: DataFrame, table_dir: str, quarantine_dir: str,
                         checkpoint_dir: str) -> StreamingQuery:
    """Parse arriving descriptor documents ``(path, modified_at, body)`` once each.

    Parsable documents are appended to ``table_dir`` and unparsable ones to
    ``quarantine_dir`` (with their path), one folder per batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = with_document(batch).persist()
        _write_batch(features_of(parsed.where(F.col("_doc").isNotNull())).select(*FEATURE_COLUMNS),
                     table_dir, batch_id)
        _write_batch(parsed.where(F.col("_doc").isNull()).select("path", "modified_at"),
                     quarantine_dir, batch_id)
        parsed.unpersist()

    return (documents.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def feature_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir, AUDIO_FEATURES).select(*FEATURE_COLUMNS)


# Vote feed tally -------------------------------------------------------------

RECORD_SCHEMA = "contest_id bigint, year int, vote_id bigint"
TALLY_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}}
    for n, t in [("contest_id", "long"), ("round", "string"), ("to_country_id", "string"),
                 ("jury_total", "double"), ("tele_total", "double"), ("records", "long")]]})
TALLY_KEY = ["contest_id", "round", "to_country_id"]


def _nullable_add(a, b):
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def tally_batch(batch: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new distinct records, their totals per key) of one batch, given the records seen before."""
    fresh = (
        batch.where(F.col("to_country_id").isNotNull())
        .dropDuplicates(["contest_id", "vote_id"])
        .join(seen.select("contest_id", "vote_id"), ["contest_id", "vote_id"], "left_anti")
    )
    totals = fresh.groupBy("contest_id", F.lower("round").alias("round"), "to_country_id").agg(
        F.sum("jury_points").alias("jury_total"),
        F.sum("tele_points").alias("tele_total"),
        F.count(F.lit(1)).alias("records"),
    )
    return fresh, totals


def merge_totals(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert per-key totals: keys in ``delta`` get old + new, other keys stay."""
    d = delta.select(*[F.col(c).alias(f"d_{c}") if c not in TALLY_KEY else F.col(c) for c in delta.columns])
    joined = previous.join(d, [previous[k].eqNullSafe(d[k]) for k in TALLY_KEY], "full")
    key_cols = [F.coalesce(previous[k], d[k]).alias(k) for k in TALLY_KEY]
    return joined.select(
        *key_cols,
        _nullable_add(previous["jury_total"], F.col("d_jury_total")).alias("jury_total"),
        _nullable_add(previous["tele_total"], F.col("d_tele_total")).alias("tele_total"),
        (F.coalesce(previous["records"], F.lit(0)) + F.coalesce(F.col("d_records"), F.lit(0))).alias("records"),
    )


def _totals(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_dir}/totals", TALLY_SCHEMA, ["contest_id"])


def start_vote_tally(votes: DataFrame, state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep running totals per (contest, lower-cased round, recipient) as votes arrive.

    Each vote_id counts once however often and however late it arrives:
    a batch's records are checked against the records accepted by earlier
    batches (a table, not in-memory state), then added to the totals table.
    Accepted records are written sorted by year, and the check reads only the
    batch's years (a short list, one value per contest year), which Parquet
    row-group statistics turn into skipped reads of older history.
    """
    spark = votes.sparkSession
    records_dir = f"{state_dir}/records"
    record_schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    table = _totals(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        years = [r[0] for r in batch.select("year").distinct().collect()]
        seen = _batches_before(spark, records_dir, record_schema, batch_id).where(F.col("year").isin(years))
        fresh, delta = tally_batch(batch, seen)
        fresh = fresh.persist()
        _write_batch(fresh.select("contest_id", "year", "vote_id").sortWithinPartitions("year", "contest_id"),
                     records_dir, batch_id)
        table.merge(batch_id, delta, merge_totals)
        fresh.unpersist()

    return (votes.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def tally_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _totals(spark, state_dir).read()


# Scoreboard fetches ----------------------------------------------------------

def _stored_scoreboards(spark: SparkSession, state_dir: str) -> KeyedTable:
    """One row per url, with the whole scoreboard in it: merges move pages, not a row for every point given."""
    schema = spark.createDataFrame([], PARSED_SCHEMA).drop("reason").schema
    return KeyedTable(spark, f"{state_dir}/table", schema, ["url"])


def start_scoreboard_upsert(fetches: DataFrame, state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Maintain the scoreboard table from arriving page fetches.

    A fetch that parses replaces its url's scoreboard when it is newer than the
    stored fetch; a fetch that fails is written to the reject log and leaves
    the table as it is.
    """
    spark = fetches.sparkSession
    table, rejects_dir = _stored_scoreboards(spark, state_dir), f"{state_dir}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        pages = batch.where(F.col("kind") == "scoreboard").select(
            "page_id", "url", "contest_id", "year", "fetched_at", "html")
        parsed = pages.mapInArrow(parse_scoreboard_batches, PARSED_SCHEMA).persist()
        _write_batch(parsed.where(F.col("reason").isNotNull())
                     .select("url", "page_id", "fetched_at", "reason"), rejects_dir, batch_id)
        table.merge(batch_id, latest_parsed(parsed).where(F.col("url").isNotNull()),
                    lambda stored, new: latest_by_url(stored.unionByName(new)))
        parsed.unpersist()

    return (fetches.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def scoreboard_table(spark: SparkSession, state_dir: str, countries: DataFrame) -> DataFrame:
    return published_points(_stored_scoreboards(spark, state_dir).read(), countries)


# Media inventory -------------------------------------------------------------

INVENTORY = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}}
    for n, t in [("stem", "string"), ("audio_rows", "long"), ("descriptor_rows", "long"),
                 ("audio_at", "timestamp_ntz"), ("descriptor_at", "timestamp_ntz")]]})


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("stem").agg(
        F.sum("audio_rows").alias("audio_rows"), F.sum("descriptor_rows").alias("descriptor_rows"),
        F.max("audio_at").alias("audio_at"), F.max("descriptor_at").alias("descriptor_at"))


def file_counts(files: DataFrame, ending: str, kind: str) -> DataFrame:
    """Each file with this ending as an inventory row of its own, under its path without the ending."""
    here = {f"{kind}_rows": F.lit(1).cast("long"), f"{kind}_at": F.col("modified_at")}
    missing = {"long": F.lit(0).cast("long"), "timestamp_ntz": F.lit(None).cast("timestamp_ntz")}
    values = [here.get(f.name, missing.get(f.dataType.typeName(), missing["long"])).alias(f.name) for f in INVENTORY.fields[1:]]
    stem = F.left("path", F.char_length("path") - len(ending)).alias("stem")
    return files.where(F.col("path").endswith(ending)).select(stem, *values)


def _inventory(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_dir}/inventory", INVENTORY, ["stem"])


def start_media_inventory(media: DataFrame, descriptors: DataFrame, state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep count of audio files and their descriptors as lists of both ``(path, modified_at)`` arrive.

    The checkpoint records which lists were taken in, and each batch is added to the stored
    inventory once. Sums and latest times don't depend on the order of arrival.
    """
    table = _inventory(media.sparkSession, state_dir)
    files = file_counts(media, ".mp3", "audio").unionByName(file_counts(descriptors, ".json", "descriptor"))
    return (files.writeStream
            .foreachBatch(lambda batch, batch_id: table.merge(
                batch_id, _summed(batch), lambda rows, new: _summed(rows.unionByName(new))) and None)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def inventory_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The inventory so far; ``pending`` files still need a descriptor."""
    status = (F.when(F.col("descriptor_rows") == 0, "pending").when(F.col("audio_rows") == 0, "no_audio").otherwise("done"))
    return _inventory(spark, state_dir).read().withColumn("status", status)
