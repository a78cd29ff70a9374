"""Format chat transcripts as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|user|>
    first turn<|more|>second turn</s>
    <|assistant|>
    the answer</s>

Control strings in a role or text are escaped with a backslash after their first character, so content cannot end its
turn or impersonate another role. Sequences that already have backslashes there get one more, which makes escaping
reversible. All other text is unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName, floor_divide, let
from runlens.llm.frames import materialize_lookup, with_struct_fields
from runlens.llm.text import coalesce_text
from runlens.plans import ordered
from runlens.plans.materialize import Stages

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
NEXT_TURN = "<|more|>"
MESSAGE_END = "</s>\n"

# The control strings <| <s> </s> |> [INST] [/INST], as (first character, remainder) regex pairs.
_CONTROL_STRINGS = (("<", r"\||/?s>"), (r"\|", ">"), (r"\[", r"/?INST\]"))

# Maximum turns per row. A long turn counts as one extra turn towards the limit for every BYTES_PER_TURN bytes.
TURNS_PER_ROW, BYTES_PER_TURN = 1024, 16 << 10
# Flags indicating whether a segment starts or ends mid-message.
_BOUNDARY_FLAGS = ("starts_inside", "ends_inside")
# The square root of TURNS_PER_ROW balances the scan cost of locating chunks and of extracting spans from them.
_SPANS_PER_CHUNK = 32


def escape(text: ColumnOrName) -> Column:
    """Escape all control strings in the text."""
    pattern = "|".join(
        rf"{first}(?=\\*+(?:{rest}))" for first, rest in _CONTROL_STRINGS
    )
    return F.regexp_replace(text, pattern, r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    """Unescape control strings. This is the exact inverse of ``escape``."""
    pattern = "|".join(
        rf"(?<={first}\\)(?=\\*+(?:{rest}))" for first, rest in _CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\(?:{pattern})", "")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, segment, is_long, formatted, loss_spans, n_messages``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points of ``formatted``, of each turn of
    ``trained_role``. Spans never include markers. A final column, ``open_role``, holds the role of the message
    continued from the previous segment, or null if there is none.

    Each conversation produces one row with segment 0, regardless of how its turns are numbered. Conversations with more
    than ``turns_per_row`` turns are flagged ``is_long`` and split into segments at turn boundaries, so no task has to
    hold all of one. Concatenating the segments in order reproduces the unsplit text exactly: a message that crosses a
    segment boundary is split after a ``<|more|>`` and counted in the segment where it starts.

    Ties on turn number are broken by role and text. Duplicate rows are preserved. Null turn numbers sort first, a null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other input columns are
    ignored, and empty input produces no rows.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    normalized = turns.select(
        "conv_id",
        "turn",
        coalesce_text("role").alias("role"),
        coalesce_text("text").alias("text"),
    )
    segments = _assign_segments(normalized, turns_per_row).groupBy(
        "conv_id", "segment", "is_long"
    )
    collected = segments.agg(
        F.collect_list(F.struct("turn", "role", "text")).alias("turns"),
        *(F.max(flag).alias(flag) for flag in _BOUNDARY_FLAGS),
    )
    messages = let(F.sort_array("turns"), _merge_adjacent_turns)
    rendered = let(
        messages,
        lambda merged: _render(merged, trained_role, *map(F.col, _BOUNDARY_FLAGS)),
    )
    return with_struct_fields(collected, rendered).drop("turns", *_BOUNDARY_FLAGS)


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation back into the original ``role, text`` of each turn.

    For a long conversation, concatenate its segments first or use ``parse_segment``.
    """

    def parse_message(message: Column) -> Column:
        header = F.substring_index(
            F.substr(message, F.lit(len(ROLE_OPEN) + 1)), ROLE_CLOSE, 1
        )
        return let(
            header,
            lambda role: F.transform(
                _split(
                    F.substr(message, F.length(role) + len(ROLE_OPEN + ROLE_CLOSE) + 1),
                    NEXT_TURN,
                ),
                lambda text: F.struct(
                    unescape(role).alias("role"), unescape(text).alias("text")
                ),
            ),
        )

    return F.flatten(
        F.transform(F.array_remove(_split(formatted, MESSAGE_END), ""), parse_message)
    )


def parse_segment(formatted: str, open_role: str) -> Column:
    """Apply ``parse_turns`` to one row of ``format_conversations``, which may start or end mid-message."""
    text = F.col(formatted)
    header = F.concat(F.lit(ROLE_OPEN), escape(open_role), F.lit(ROLE_CLOSE))
    trimmed = F.when(
        text.endswith(NEXT_TURN), F.left(text, F.length(text) - len(NEXT_TURN))
    ).otherwise(text)
    return parse_turns(F.concat_ws("", header, trimmed))


def extract_loss_texts(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract the unescaped text of each span in the loss mask.

    Spark locates a code point by scanning the string, so adjacent spans are extracted from a shared chunk of the text.
    """

    def extract_chunk_texts(spans: Column) -> Column:
        chunk_start = F.array_min(spans["start"])
        chunk_end = F.array_max(
            F.transform(spans, lambda span: span["start"] + span["length"])
        )

        def extract_spans(chunk_text: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.substr(
                    chunk_text, span["start"] - chunk_start + 1, span["length"]
                ),
            )

        return let(
            F.substr(formatted, chunk_start + 1, chunk_end - chunk_start), extract_spans
        )

    start_indices = F.sequence(
        F.lit(1), F.greatest(F.size(loss_spans), F.lit(1)), F.lit(_SPANS_PER_CHUNK)
    )
    span_chunks = F.transform(
        start_indices, lambda index: F.slice(loss_spans, index, _SPANS_PER_CHUNK)
    )
    return F.transform(
        F.flatten(F.transform(span_chunks, extract_chunk_texts)), unescape
    )


def _assign_segments(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Add ``segment`` and ``is_long``. Sizes are computed first, so only long conversations need a distributed sort."""
    size_bytes = F.octet_length("role") + F.octet_length("text")
    weight = F.least(floor_divide(size_bytes, BYTES_PER_TURN) + 1, F.lit(turns_per_row))
    conversation_weights = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(weight).alias("weight")
    )
    oversized = conversation_weights.filter(F.col("weight") > turns_per_row).select(
        "long_id"
    )
    long_ids = materialize_lookup(
        Stages(turns.sparkSession, "conversations"), oversized
    )
    flags = dict.fromkeys(("is_long", *_BOUNDARY_FLAGS), F.lit(False))
    unsegmented = turns.withColumns({"segment": F.lit(0).cast("long"), **flags})
    if long_ids.isEmpty():
        return unsegmented

    join_condition = F.expr("conv_id <=> long_id")
    # Break ties by source partition id so that duplicate rows are also distributed across tasks.
    # Wrapping the turn number in a struct makes nulls sort first.
    sort_keys = {"number": F.struct("turn"), "origin": F.spark_partition_id()}
    long_conversations = turns.withColumns(sort_keys).join(
        long_ids, join_condition, "left_semi"
    )
    sort_order = ["number", "role", "text", "origin"]
    long_conversations = ordered.running(
        long_conversations,
        ["conv_id"],
        sort_order,
        earlier=ordered.before(F.sum, weight),
    ).fillna({"earlier": 0})
    long_conversations = long_conversations.drop(*sort_keys).withColumn(
        "segment", floor_divide(F.col("earlier"), turns_per_row)
    )

    turn_metadata = F.struct("earlier", "segment", "role")
    neighbours = {
        "previous": ordered.before(F.max, turn_metadata),
        "next": ordered.after(F.min, turn_metadata),
    }
    long_conversations = ordered.running(
        long_conversations, ["conv_id"], ["earlier"], **neighbours
    )
    boundary_flags = (
        F.expr(f"{neighbour}.role <=> role AND {neighbour}.segment != segment")
        for neighbour in neighbours
    )
    segmented = long_conversations.select(
        *turns.columns, "segment", F.lit(True), *boundary_flags
    )
    return unsegmented.join(long_ids, join_condition, "left_anti").union(segmented)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns into ``role, texts``. Only indices are accumulated, so text is copied once."""

    def append_on_role_change(start_indices: Column, index: Column) -> Column:
        role_changed = turns[index]["role"] != F.get(turns, index - 1)["role"]
        return F.when(role_changed, F.array_append(start_indices, index)).otherwise(
            start_indices
        )

    def split_into_messages(start_indices: Column) -> Column:
        def build_message(start: Column, message_index: Column) -> Column:
            end = F.coalesce(F.get(start_indices, message_index + 1), F.size(turns))
            texts = F.slice(turns, start + 1, end - start)["text"]
            return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

        return F.transform(start_indices, build_message)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array(F.lit(0)),
        append_on_role_change,
        split_into_messages,
    )


def _render(
    messages: Column, trained_role: str, starts_inside: Column, ends_inside: Column
) -> Column:
    def build_fragments(message: Column, message_index: Column) -> Column:
        """Return each turn's escaped text with its leading and trailing markers."""
        header = F.concat(F.lit(ROLE_OPEN), escape(message["role"]), F.lit(ROLE_CLOSE))
        prefix = F.when(starts_inside & (message_index == 0), "").otherwise(header)
        suffix = F.when(
            ends_inside & (message_index == F.size(messages) - 1), NEXT_TURN
        ).otherwise(MESSAGE_END)
        return F.transform(
            message["texts"],
            lambda text, turn_index: F.struct(
                F.when(turn_index == 0, prefix).otherwise(NEXT_TURN).alias("before"),
                escape(text).alias("text"),
                F.when(turn_index == F.size(message["texts"]) - 1, suffix)
                .otherwise("")
                .alias("after"),
                (message["role"] == trained_role).alias("trained"),
            ),
        )

    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        start = acc["end"] + F.length(fragment["before"])
        length = F.length(fragment["text"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        return F.struct(
            (start + length + F.length(fragment["after"])).alias("end"),
            F.when(fragment["trained"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    def assemble_segment(fragments: Column) -> Column:
        rendered = F.transform(
            fragments,
            lambda fragment: F.concat(
                fragment["before"], fragment["text"], fragment["after"]
            ),
        )
        initial_acc = F.struct(
            F.lit(0).alias("end"),
            F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
        )
        return F.struct(
            F.array_join(rendered, "").alias("formatted"),
            F.aggregate(fragments, initial_acc, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
            (F.size(messages) - starts_inside.cast("long")).alias("n_messages"),
            F.when(starts_inside, messages[0]["role"]).alias("open_role"),
        )

    return let(F.flatten(F.transform(messages, build_fragments)), assemble_segment)


def _split(text: ColumnOrName, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")
