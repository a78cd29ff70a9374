"""Fuzzy-match requested names to stored names within edit distance 1, without pairwise comparison.

Each stored name is indexed unchanged (gap 0) and with each character deleted in turn (gap = its position). A requested
name probes the few index keys that cover all names within one edit of it, so matching is an exact equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages
from runlens.vocabulary import ARTIFACT_KEY

_JOIN_KEY = ["kind", "gap", "rest"]


def find_nearest_names(
    requested_names: DataFrame, stored_names: DataFrame
) -> DataFrame:
    """Return the closest stored name of the same kind and its ``distance`` (0 or 1) per distinct ``kind, name``.

    Edit distance is case-insensitive and measured in code points. On ties, the name that sorts first is the
    ``suggestion``. Both columns are null if no name is within one edit.
    """
    probes = Stages(requested_names.sparkSession, "probes").save(
        _probes(requested_names, stored_names)
    )
    # Very few entries are ever probed. Prefiltering by hash is much cheaper than grouping all of them by text.
    probe_hashes = probes.select(F.xxhash64(*_JOIN_KEY).alias("hash")).distinct()
    entries = _explode_deletion_variants(
        stored_names.withColumn("gaps", F.length(F.lower("name")))
    ).withColumn("hash", F.xxhash64(*_JOIN_KEY))
    index = (
        join_summary(entries, probe_hashes, "hash", "left_semi")
        .groupBy(*_JOIN_KEY)
        .agg(F.min("name").alias("suggestion"))
    )
    return (
        join_summary(probes, index, _JOIN_KEY, "left")
        .groupBy(*ARTIFACT_KEY)
        .agg(
            F.min(
                F.when(F.isnotnull("suggestion"), F.struct("distance", "suggestion"))
            ).alias("nearest")
        )
        .select(*ARTIFACT_KEY, "nearest.suggestion", "nearest.distance")
    )


def _probes(requested_names: DataFrame, stored_names: DataFrame) -> DataFrame:
    # Requested names are arbitrary text, so skip generating deletion variants for those too long to match.
    length = F.length(F.lower("name"))
    num_variants = F.when(
        length <= stored_names.agg(F.max(length)).scalar() + 1, length
    ).otherwise(0)
    return _explode_deletion_variants(
        requested_names.withColumn("gaps", num_variants)
    ).selectExpr(
        *ARTIFACT_KEY,
        """inline(array(
            struct(gap AS gap, rest AS rest, least(gap, 1L) AS distance),  -- the same, or one character changed
            struct(0 AS gap, rest AS rest, least(gap, 1L) AS distance),    -- one character too many
            struct(gap + 1 AS gap, lowered AS rest, 1L AS distance)        -- one character too few
        ))""",
    )


def _explode_deletion_variants(names: DataFrame) -> DataFrame:
    return (
        names.withColumn("lowered", F.lower("name"))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), "gaps")))
        .withColumn(
            "rest", F.expr("left(lowered, gap - 1) || substr(lowered, gap + 1)")
        )
    )
