"""Remove boilerplate lines that appear in many documents, such as licences, menus and signatures. Uses no Python UDFs.

Lines are counted by a 128-bit hash, so each shuffle moves a few dozen bytes per line and no text. To avoid skew, a hot
line (one in a third of the corpus, say) is first distributed across tasks by document, and the counts are then summed.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import let, coalesce_array
from runlens.llm.frames import materialize_lookup, with_struct_fields
from runlens.llm.text import ascii_lower, coalesce_text
from runlens.plans.materialize import Stages

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class LineDedupRule:
    """A duplicate line has at least ``min_chars`` code points and appears in at least ``min_documents`` documents."""

    min_chars: int = 20
    min_documents: int = 3

    def __post_init__(self):
        if self.min_chars < 0 or self.min_documents < 2:
            raise ValueError(
                "min_chars must not be negative, and it takes at least two documents to share a line"
            )


def drop_duplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Deduplicate lines across documents, adding or overwriting ``n_lines``, ``n_dropped`` and ``kept_text``.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A to Z. The
    document with the largest id among those containing a duplicate line keeps every occurrence; the line is removed
    from all other documents. The remaining lines keep their original order and content.

    Null or empty text counts as one empty line. Text with no lines removed is returned unchanged, even if null, and
    text with all lines removed becomes empty. Text is never truncated, and runtime is linear in its length.
    Rows with the same id count as one document, but each row is cleaned separately; null is the smallest id.
    All rows and other columns are preserved, and empty input produces empty output.
    """
    stages = Stages(docs.sparkSession, "lines")
    line_hashes = stages.save(_hash_lines(docs, rule))
    line_stats = line_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.count_distinct(F.struct("row.doc_id")).alias("documents"),
        F.max("row.doc_id").alias("keeper"),
    )
    duplicates = materialize_lookup(
        stages,
        line_stats.filter(F.col("documents") >= rule.min_documents).drop("documents"),
    )
    lines_to_drop = line_hashes.join(duplicates, _HASH_COLUMNS).filter(
        "NOT row.doc_id <=> keeper"
    )

    key_col, dropped_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    # The set of positions is bounded by the row's line count, no matter how many duplicates of the row exist.
    drops_by_row = lines_to_drop.groupBy(F.col("row").alias(key_col)).agg(
        F.collect_set("position").alias(dropped_col)
    )
    joined = docs.join(
        materialize_lookup(stages, drops_by_row), _row_key() == F.col(key_col), "left"
    )
    return with_struct_fields(
        joined, let(_lines(), lambda lines: _rebuild_text(lines, F.col(dropped_col)))
    ).drop(key_col, dropped_col)


def _lines() -> Column:
    return F.split(coalesce_text("text"), "\n")


def _row_key() -> Column:
    """Build a join key that distinguishes texts with the same id. The struct makes it null-safe."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _hash_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    lines = docs.select(_row_key().alias("row"), "text").select(
        "row", F.posexplode(_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    eligible_lines = trimmed.filter(F.length("line") >= rule.min_chars)
    # Fast path: on ASCII text, the built-in lower() matches ascii_lower() and is many times faster.
    normalized = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(ascii_lower("line"))
    hash_cols = (
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return eligible_lines.withColumn("key", normalized).select(
        "row", "position", *hash_cols
    )


def _rebuild_text(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    kept_text = F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.size(coalesce_array(dropped_positions)).cast("long").alias("n_dropped"),
        F.nvl2(dropped_positions, kept_text, "text").alias("kept_text"),
    )
