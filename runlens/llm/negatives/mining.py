"""Hard negative mining: find each anchor's positives, then the negatives that score just below each positive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import exact
from runlens.llm.negatives.index import MAX_SCORE
from runlens.llm.negatives.join import VectorTable, search_windows
from runlens.plans.latest import latest
from runlens.plans.materialize import Stages

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


@dataclass(frozen=True)
class MiningSettings:
    """The number of positives per anchor and negatives per positive, and the score range for hard negatives."""

    positives: int = 5
    negatives: int = 5
    # Score range for negatives, as a percentage of the positive's score. Rows scoring higher are likely mislabelled.
    lowest_percent: int = 80
    highest_percent: int = 100
    # Each component x is quantized to floor(scale * x), so scores are exact and reproducible across machines.
    scale: int = 256
    # Number of vector components per block of rows or windows. A task needs about 100 bytes per component.
    block_values: int = 1 << 20

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.block_values) < 1:
            raise ValueError(
                "positives, negatives, scale and block_values must be at least 1"
            )
        if not 0 <= self.lowest_percent <= self.highest_percent:
            raise ValueError("lowest_percent must be from 0 to highest_percent")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine hard negatives from ``vec_id, embedding, label`` rows. The result matches a brute-force search.

    Rows are ranked by descending inner product with the anchor, then by ascending id. An anchor's positives are the top
    rows with the same label, excluding itself. Each positive's negatives are the top rows with a different label within
    its score range. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Fewer rows
    are returned if too few qualify, and none for positives that score below zero or for empty input.

    Rows with a null id, label or vector, or with any null or non-finite component, are skipped. Vectors can have any
    length; shorter ones are zero-padded. Rows are deduplicated by id, keeping the greatest by label and vector. Scores
    saturate at the 64-bit limits, labels are compared by a 64-bit hash, and other columns are ignored.
    """
    stages = Stages(embeddings.sparkSession, "negatives")
    metrics_expr = F.struct(
        F.count("*"),
        F.greatest(F.max(F.size("vector")), F.lit(1)),
        F.zeroifnull(F.max("norm")),
        F.zeroifnull(
            F.max(
                F.greatest(F.array_max("vector"), F.bitwise_not(F.array_min("vector")))
            )
        ),
    )
    rows, metrics = stages.save_and_observe(
        _prepare_embeddings(embeddings, is_anchor, settings), metrics_expr
    )
    n_rows, dimensions, max_norm, max_magnitude = metrics
    # Every join shuffles the vectors, so downcast them to the smallest integer type that fits.
    element_type = next(
        name
        for name, bits in _INTEGER_BITS.items()
        if max_magnitude.bit_length() < bits
    )
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{element_type}>"))
    block_rows = max(1, settings.block_values // dimensions)
    vectors = VectorTable(
        rows.select("id", "label", "vector"), n_rows, dimensions, block_rows
    )

    # Scores are bounded by the product of the norms; the extra 0.1% allows for rounding error.
    score_bound = F.ceil(F.col("norm") * max_norm * 1.001)
    anchors = rows.filter("is_anchor").selectExpr(
        "id AS anchor_id", "id AS window_id", "label", "vector", "norm"
    )
    anchors = anchors.withColumns({"low": -score_bound, "high": score_bound})
    anchors = search_windows(
        anchors, vectors, same_label=True, size=settings.positives, stages=stages
    )

    percents = (settings.lowest_percent, settings.highest_percent)
    low, high = (exact(F.col("score")) * percent / 100 for percent in percents)
    pairs = anchors.select(
        "anchor_id", "label", "vector", F.inline("hits")
    ).withColumnRenamed("id", "window_id")
    pairs = pairs.withColumns(
        {"low": _clamp_score(F.ceil(low)), "high": _clamp_score(F.floor(high))}
    )
    pairs = search_windows(
        pairs, vectors, same_label=False, size=settings.negatives, stages=stages
    )
    return pairs.select(
        "*", F.posexplode("hits").alias("place", "negative")
    ).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "place + 1 AS rank",
        "negative.id AS negative_id",
        "score AS positive_score",
        "negative.score AS negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, settings: MiningSettings
) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_rows = embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL").filter(
        is_finite
    )
    valid_rows = valid_rows.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * settings.scale)
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    deduplicated = latest(valid_rows, ["id"], ["label", "embedding", "is_anchor"])
    quantized = deduplicated.select(
        "id", F.xxhash64("label").alias("label"), vector.alias("vector"), "is_anchor"
    )
    return quantized.withColumn("norm", norm)


def _clamp_score(score: Column) -> Column:
    return F.greatest(F.least(score, F.lit(MAX_SCORE)), F.lit(-MAX_SCORE)).cast("long")
