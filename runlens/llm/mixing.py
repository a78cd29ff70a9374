"""Mix data sources to target weights using Sainte-Laguë apportionment.

Fixed-size token blocks are allocated in sequence, each to the source with the highest quotient
``target / (2 * allocated blocks + 1)``, until every source reaches its target. A source's last block may be partial.
Consecutive blocks form a shard, so every shard has integer quotas, and training can stop after any shard without
skewing the mix. The number of blocks and shards scales with the corpus.

The seed determines the contents of the blocks: each source's documents are shuffled deterministically, concatenated,
repeated for more epochs if needed, and split into blocks, which the quotas consume in order. A document's contribution
to the mix is the sum of its segments in the allocated blocks.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import floor_divide
from runlens.llm.frames import materialize_lookup, get_shuffle_partitions
from runlens.plans import ordered
from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages

_DOCUMENT_COLUMNS = ("doc_id", "key.source", "size", "source_size", "target", "taken")
# A source's blocks are generated in batches of this size to distribute large sources across tasks.
_BLOCKS_PER_RUN = 256


@dataclass(frozen=True)
class MixSettings:
    """Token budget and block and shard layout of a mix."""

    # The budget as a multiple of the total token count, and the maximum number of times a document can be used.
    budget_share: float = 1.0
    max_repeats: int = 2
    block_tokens: int = 1024
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget_share < 0
            or min(self.max_repeats, self.block_tokens, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and repeats, block and shard sizes must be at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A data mixing plan whose tables are computed lazily."""

    settings: MixSettings
    # The `documents` rows plus the shuffle key (`draw`), offset within the source, and source token limit (`allowed`).
    laid_out: DataFrame
    # One row per source, with key, target and allowed.
    sources: DataFrame

    @property
    def block_tokens(self) -> int:
        """The number of tokens in a full block."""
        return self.settings.block_tokens

    @property
    def documents(self) -> DataFrame:
        """A preview of the full ``selection`` that skips block allocation, for tuning weights cheaply."""
        return self.laid_out.select(*_DOCUMENT_COLUMNS)

    def selection(self, n_shards: int | None = None) -> DataFrame:
        """Return the number of tokens selected from each input row, across all shards or the first ``n_shards``.

        The columns are ``doc_id, source, size, source_size, target``, ``taken`` (selected tokens, including repeats)
        and ``first_shard`` (the first shard that reads from the document).
        """
        return self._selected(n_shards).select(*_DOCUMENT_COLUMNS, "first_shard")

    def cut_offs(self) -> DataFrame:
        """Return the sampling cutoffs for each source as ``key, epochs, last_draw``.

        ``epochs`` is the number of full passes, and documents with a shuffle key up to ``last_draw`` get an extra copy.
        A copy counts if the blocks contain at least half of the document.
        """
        n_copies = F.expr("(2 * taken + size) DIV (2 * size)").alias("uses")
        by_copy_count = (
            self._selected()
            .filter("size > 0")
            .groupBy("key", n_copies)
            .agg(F.max("draw").alias("draw"))
        )
        last_draw = F.when(F.count("*") > 1, F.max_by("draw", "uses")).alias(
            "last_draw"
        )
        return by_copy_count.groupBy("key").agg(
            F.min("uses").alias("epochs"), last_draw
        )

    @property
    def quotas(self) -> DataFrame:
        """Block counts per shard and source: ``shard, source, blocks``. A partial block counts as one."""
        return self._blocks.groupBy("shard", "key.source").agg(
            F.count("*").alias("blocks")
        )

    @property
    def pieces(self) -> DataFrame:
        """The document segments in each block: ``shard, block, source, doc_id, epoch, token_start, n_tokens``."""
        return self._pieces().select(
            "shard", "block", "key.source", "doc_id", "epoch", "token_start", "n_tokens"
        )

    def _selected(self, n_shards: int | None = None) -> DataFrame:
        segments = (
            self._pieces()
            if n_shards is None
            else self._pieces().filter(F.col("shard") < n_shards)
        )
        # Offsets are unique among the non-empty documents of a source.
        join_keys = ["key", "offset", "size"]
        totals = segments.groupBy(*join_keys).agg(
            F.sum("n_tokens").alias("taken"), F.min("shard").alias("first_shard")
        )
        return join_summary(
            self.laid_out.drop("taken"), totals.hint("merge"), join_keys, "left"
        ).fillna({"taken": 0})

    def _pieces(self) -> DataFrame:
        return _split_at_block_boundaries(
            self.laid_out, self._blocks, self.block_tokens, self.settings.max_repeats
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        return apportion(
            self.sources, self.block_tokens, self.settings.blocks_per_shard
        )


def compute_document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize ``doc_id, source, size``, the only columns needed for planning. Null or negative sizes become 0."""
    sizes = docs.select(
        "doc_id", "source", F.greatest(size, F.lit(0)).cast("long").alias("size")
    )
    return Stages(docs.sparkSession, "sizes").save(sizes)


def plan_mix(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix from the output of ``compute_document_sizes`` and a ``weight`` per ``source``.

    The budget is allocated by weight. Targets are capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources. Each source gets its target, rounded to a whole token, with at most one document
    truncated.

    Null is a valid source. Sources without a positive weight get no tokens; if a source has several weights, the
    largest is used. Quotient ties are broken by source name. Duplicate rows are separate documents, documents of size 0
    are never selected, and other columns are ignored. The same seed gives the same plan on any cluster.
    Long documents span as many blocks as needed, and empty input produces a plan with empty tables.
    """
    stages = Stages(sizes.sparkSession, "mix")
    docs = sizes.select(_source_key(), "doc_id", "size", _shuffle_key(settings.seed))
    token_limit = F.least(F.round("target").cast("long"), "capacity").alias("allowed")
    sources = stages.save(
        _compute_source_targets(docs, weights, settings).select(
            "key", "source_size", "target", token_limit
        )
    )
    with_offsets = ordered.running(
        docs, ["key"], ["draw", "doc_id", "size"], offset=ordered.before(F.sum, "size")
    )
    with_offsets = with_offsets.fillna({"offset": 0}).join(
        materialize_lookup(stages, sources), "key"
    )

    full_epochs = F.expr("allowed div source_size")
    partial_epoch_tokens = F.expr(
        "greatest(0, least(size, allowed % source_size - offset))"
    )
    selected_tokens = F.when(
        F.col("size") > 0, full_epochs * F.col("size") + partial_epoch_tokens
    ).otherwise(0)
    return Mix(settings, with_offsets.withColumn("taken", selected_tokens), sources)


def apportion(
    sources: DataFrame, block_tokens: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate blocks by highest ``target`` quotient until each ``key`` has enough for its ``allowed`` tokens.

    Returns ``key, source_block, block, shard``, where ``source_block`` and ``block`` are the zero-based block indices
    within the source and within the mix.
    """
    last_block = floor_divide(F.col("allowed") - 1, block_tokens)
    batch_start = F.col("first_of_run")
    quotients = (
        sources.filter("allowed > 0")
        .withColumn(
            "first_of_run",
            F.explode(F.sequence(F.lit(0), last_block, F.lit(_BLOCKS_PER_RUN))),
        )
        .repartition(get_shuffle_partitions(sources), "key", "first_of_run")
        .withColumn(
            "source_block",
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + _BLOCKS_PER_RUN - 1, last_block)
                )
            ),
        )
        .select(
            "key",
            "source_block",
            (F.col("target") / (2 * F.col("source_block") + 1)).alias("quotient"),
        )
    )
    ranked = ordered.number_rows(
        quotients, [ordered.descending("quotient"), "key.source"]
    )
    block = F.col("row_no") - 1
    shard = floor_divide(block, blocks_per_shard)
    return ranked.select(
        "key", "source_block", block.alias("block"), shard.alias("shard")
    )


def resample_documents(docs: DataFrame, mix: Mix, has_tokens: Column) -> DataFrame:
    """Resample whole documents, emitting each non-empty row once per epoch in which the mix selects half of it or more.

    The shuffle key is derived from the id, so one cutoff per source is enough, which avoids a shuffle join between the
    text and the plan. Rows with the same id and source get the same number of copies. Other columns are preserved.
    """
    keyed_docs = docs.filter(has_tokens).select(
        _source_key(), _shuffle_key(mix.settings.seed), F.struct("*").alias("row")
    )
    with_cutoffs = keyed_docs.join(
        materialize_lookup(Stages(docs.sparkSession, "cut-offs"), mix.cut_offs()), "key"
    )
    n_copies = F.expr("int(epochs) + if(draw <= last_draw, 1, 0)")
    return with_cutoffs.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row.*")


def _shuffle_key(seed: int) -> Column:
    """Return a seeded hash that orders documents pseudorandomly within their source."""
    return F.xxhash64(F.lit(seed), "doc_id").alias("draw")


def _source_key() -> Column:
    """Build a null-safe join key for the source. Null fields compare equal inside a struct."""
    return F.struct("source").alias("key")


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute ``key, source_size, capacity, target``. The unpartitioned windows process only one row per source.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source gives a candidate rate by
    assuming that all preceding sources are saturated and splitting the remaining budget by weight. The actual number of
    tokens per unit weight is the maximum of these rates.
    """
    is_valid_weight = (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    source_weights = (
        weights.filter(is_valid_weight)
        .groupBy(_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = (
        docs.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    max_repeats = F.when(F.isnotnull("weight"), settings.max_repeats).otherwise(0)
    sources = sources.withColumn("capacity", F.col("source_size") * max_repeats)

    global_window = Window.partitionBy()
    preceding_window = Window.orderBy(
        F.col("capacity") / F.col("weight"), "key"
    ).rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(global_window) * settings.budget_share
    remaining_tokens = budget - F.zeroifnull(F.sum("capacity").over(preceding_window))
    remaining_weight = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    with_rates = sources.withColumn(
        "rate", F.try_divide(remaining_tokens, remaining_weight)
    )
    target = F.least(
        F.max("rate").over(global_window) * F.col("weight"),
        F.col("capacity").cast("double"),
    )
    return with_rates.select("key", "source_size", "capacity", target.alias("target"))


def _split_at_block_boundaries(
    docs: DataFrame, blocks: DataFrame, block_tokens: int, max_repeats: int
) -> DataFrame:
    """Split each copy of a document into segments at its source's block boundaries."""
    doc_spans = (
        docs.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
        )
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .withColumn("end", F.expr("least(start + size, allowed)"))
        .filter("start < end")
    )
    overlapping_blocks = F.sequence(
        floor_divide(F.col("start"), block_tokens),
        floor_divide(F.col("end") - 1, block_tokens),
    )
    segment_start = F.greatest("start", F.col("source_block") * block_tokens)
    segment_end = F.least("end", (F.col("source_block") + 1) * block_tokens)
    # Force a sort-merge join: Spark estimates the size of `blocks` from before the explode and would broadcast it.
    return (
        doc_spans.withColumn("source_block", F.explode(overlapping_blocks))
        .join(blocks.hint("merge"), ["key", "source_block"])
        .withColumns(
            {
                "token_start": segment_start - F.col("start"),
                "n_tokens": segment_end - segment_start,
            }
        )
    )
