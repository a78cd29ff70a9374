"""Digests of formatted conversations, used to verify that formatting is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import with_columns_evaluated_once
from runlens.llm import chat

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_messages")
_TEXT_COLUMNS = ("transcript", "loss")


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute digests and counts for each conversation.

    ``turns_sha256`` hashes the role and text of its ``n_turns`` turns, each followed by a line feed. ``loss_sha256``
    hashes the ``loss_chars`` code points covered by the loss mask. Segments are parsed and counted before the shuffle.
    Partial SHA-256 hashes cannot be merged, so the two hashed texts of a long conversation must each fit in one row.
    """
    parsed = with_columns_evaluated_once(
        segments,
        turns=chat.parse_segment("formatted", "open_role"),
        loss=F.array_join(chat.extract_loss_texts("formatted", "loss_spans"), ""),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    segment_stats = parsed.withColumns(
        {
            "transcript": F.array_join(lines, ""),
            "n_turns": F.size("turns").cast("long"),
            "loss_chars": F.length("loss").cast("long"),
            "formatted_chars": F.length("formatted").cast("long"),
        }
    )
    aggregated = (
        segment_stats.filter("is_long")
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", *_TEXT_COLUMNS))).alias(
                "parts"
            ),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    long_conversations = aggregated.select(
        "conv_id",
        *(F.array_join(f"parts.{name}", "").alias(name) for name in _TEXT_COLUMNS),
        *_COUNT_COLUMNS,
    )
    return long_conversations.union(
        segment_stats.filter("NOT is_long").select(*long_conversations.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
