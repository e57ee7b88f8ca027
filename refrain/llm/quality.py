"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a new policy (another choice of rules) or a
study of what each rule contributes only reads the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from refrain.llm.words import WHITE_SPACE, Block, blocks, grams, mix, words

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named condition over the measures; a document fails where it is true."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]


# The position of a rule is its bit in the ledger: append new rules, never reorder them.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
)
BASE = Policy("base", ("few_words", "repeated_windows"))
PROSE = Policy("prose-1", tuple(rule.name for rule in RULES))


def _measures(block: Block) -> dict[str, np.ndarray]:
    found, size = words(block), len(block)
    solid = ~np.isin(block.data, np.frombuffer(WHITE_SPACE, np.uint8))
    chars = solid & ((block.data & 0xC0) != 0x80)  # UTF-8 continuation bytes are no characters
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
    windows, at = grams(found, 3)
    _, same, times = np.unique(mix(windows + found.doc[at].astype(np.uint64)),
                               return_inverse=True, return_counts=True)
    repeated = np.zeros(len(found.doc) + 3, bool)
    again = at[times[same] > 1]
    for k in range(3):
        repeated[again + k] = True
    lines = np.zeros((size, 2), np.int64)
    for i in range(size):
        full = [line for line in block.text(i).split(b"\n") if line.strip(WHITE_SPACE)]
        lines[i] = len(full), len(full) - len(set(full))
    return {
        "n_words": np.bincount(found.doc, minlength=size),
        "word_chars": per_text(chars),
        "n_symbols": per_text(np.isin(block.data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_lines": lines[:, 0],
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": np.bincount(found.doc[repeated[:len(found.doc)]], minlength=size),
    }


def ledger(docs: DataFrame, text: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """Measure every whole text once and store one bit per failed rule.

    Returns ``document`` (the input row as a struct, so its column names never
    clash with the measures), the measures and ``failed_rules``. A NULL or
    empty text has no words and fails ``few_words``; repeated rows stay.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = _measures(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").slice(block.first, len(block)),
                     *(pa.array(found[name].astype(np.int64)) for name in MEASURES)],
                    ["document", *MEASURES])

    rows = docs.select(F.struct("*").alias("document"), F.col(text).cast("string").alias("text"))
    schema = StructType([rows.schema["document"], *(StructField(m, LongType()) for m in MEASURES)])
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return rows.mapInArrow(measured, schema).withColumn("failed_rules", bits)


def mask(policy: Policy, rules: Iterable[Rule] = RULES) -> int:
    """The ledger bits that a policy reads."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in set(policy.rules))


def passes(policy: Policy, rules: Iterable[Rule] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablation(entries: DataFrame, policy: Policy, rules: Iterable[Rule] = RULES) -> DataFrame:
    """What each rule of a policy rejects, and what only it rejects.

    ``rule, n_failed, n_only``: dropping the rule would keep ``n_only`` more
    documents. Documents collapse to their bit patterns before anything else.
    """
    patterns = (entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy, rules))).alias("bits"))
                .agg(F.count("*").alias("n")))
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
        for bit, rule in enumerate(rules) if rule.name in policy.rules])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", per_rule)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def keep_good(docs: DataFrame, policy: Policy = PROSE, text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with their own columns."""
    return ledger(docs, text).where(passes(policy)).select("document.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document under the base and the prose policy."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return ledger(docs).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(PROSE).alias("kept"), "failed_rules")
