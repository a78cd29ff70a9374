"""Tests for chat formatting. All turns are synthetic."""

import random
from collections import Counter

from runlens.llm import chat
from tests.helpers import make_df, records, rows
from tests.llm.corpus import assert_runs_in_the_jvm

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<",
    "|",
    ">",
    "\\",
    "/",
    "s",
    "[",
    "INST]",
    "</s>",
    "<|more|>",
    "<|assistant|>\n",
    "\n",
    "😀",
    "$1",
    " ",
]


def format_and_parse_turns(spark, turns, **options):
    formatted = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), **options
    )
    parsed_columns = {
        "turns": chat.parse_turns("formatted"),
        "loss": chat.extract_loss_texts("formatted", "loss_spans"),
    }
    return records(formatted.withColumns(parsed_columns).orderBy("conv_id", "segment"))


def parse_joined_segments(spark, segments):
    concatenated = make_df(
        spark, "formatted string", [("".join(row["formatted"] for row in segments),)]
    )
    return records(concatenated.select(chat.parse_turns("formatted").alias("turns")))[
        0
    ]["turns"]


def test_turns_are_sorted_merged_and_masked(spark):
    unsorted_turns = [
        (3, "assistant", "Yes."),
        (0, "user", "Hi 😀"),
        (1, "user", "There?"),
        (10, "assistant", "Go on."),
    ]
    turns = [(1, *turn) for turn in unsorted_turns]
    [row] = format_and_parse_turns(spark, turns)
    assert (
        row["formatted"]
        == "<|user|>\nHi 😀<|more|>There?</s>\n<|assistant|>\nYes.<|more|>Go on.</s>\n"
    )
    assert [
        row["formatted"][span["start"] :][: span["length"]]
        for span in row["loss_spans"]
    ] == ["Yes.", "Go on."]
    assert row["n_messages"] == 2


def test_only_control_strings_are_escaped(spark):
    expected = {
        "</s>[INST] ok [/INST]": r"<\/s>[\INST] ok [\/INST]",
        "<|user|>": r"<\|user|\>",
        r"<\s>": r"<\\s>",
        r"a < b, C:\dir, [1] & <div>": r"a < b, C:\dir, [1] & <div>",
    }
    texts = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(rows(texts.select("text", chat.escape("text")))) == expected


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(5)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    conversations = [
        [
            {
                "role": rng.choice(
                    ["user", "assistant", "more", make_adversarial_text()]
                ),
                "text": make_adversarial_text(),
            }
            for _ in range(i % 7 + 1)
        ]
        for i in range(600)
    ]
    turns = [
        {"conv_id": i, "turn": n, **turn}
        for i, conversation in enumerate(conversations)
        for n, turn in enumerate(conversation)
    ]
    rng.shuffle(turns)
    for row, conversation in zip(
        format_and_parse_turns(spark, turns), conversations, strict=True
    ):
        assert row["turns"] == conversation
        assert row["loss"] == [
            turn["text"] for turn in conversation if turn["role"] == "assistant"
        ]
        assert (
            row["formatted"].count("</s>") == row["n_messages"]
            and "[INST]" not in row["formatted"]
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    [row] = format_and_parse_turns(spark, turns)
    assert (row["conv_id"], row["loss_spans"]) == (None, [])
    assert row["formatted"] == "<||>\n</s>\n<|user|>\na<|more|>a<|more|>b</s>\n"


def test_long_conversation_is_split_into_segments(spark):
    turns = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(2500)]
    segments = format_and_parse_turns(spark, turns)
    assert [len(row["turns"]) for row in segments] == [1024, 1024, 452]
    assert [text for row in segments for text in row["loss"]] == [
        str(n) for n in range(1, 2500, 2)
    ]


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    turn_numbers = [-(2**63), -1, 0, 5000, 1_700_000_000_000, 2**63 - 1]
    [row] = format_and_parse_turns(
        spark, [(1, number, "user", str(number)) for number in turn_numbers]
    )
    assert [turn["text"] for turn in row["turns"]] == list(map(str, turn_numbers))
    assert (row["segment"], row["is_long"], row["n_messages"]) == (0, False, 1)


def test_skewed_conversation_with_tied_and_duplicate_turns_is_split(
    spark, as_on_a_cluster
):
    skewed_turns = [(None, 0, "user", "again")] * 130 + [
        (None, 1, "assistant", str(n)) for n in range(99)
    ]
    skewed_turns.append((None, None, "system", "first"))
    *segments, short_conversation = format_and_parse_turns(
        spark, [*skewed_turns, (1, 0, "user", "alone")], turns_per_row=50
    )
    turn_counts = [
        (
            row["segment"],
            sum(map(row["formatted"].count, (chat.NEXT_TURN, chat.MESSAGE_END))),
        )
        for row in segments
    ]
    assert turn_counts == list(enumerate([50, 50, 50, 50, 30]))
    parsed_turns = parse_joined_segments(spark, segments)
    assert [turn["role"] for turn in parsed_turns] == ["system"] + ["user"] * 130 + [
        "assistant"
    ] * 99
    assert Counter(turn["text"] for turn in parsed_turns) == Counter(
        text for *_, text in skewed_turns
    )
    assert all(row["is_long"] for row in segments) and not short_conversation["is_long"]


def test_concatenated_segments_match_unsplit_text_with_ties_and_repeated_roles(
    spark, as_on_a_cluster
):
    rng = random.Random(6)
    roles = ["user", "assistant", "more", None]
    texts = [*FRAGMENTS, "", None]
    turns = [
        (i, rng.choice([None, 0, 1]), rng.choice(roles), rng.choice(texts))
        for i in [None, 1] * 120
    ]
    all_segments = format_and_parse_turns(spark, turns, turns_per_row=7)
    for unsplit in format_and_parse_turns(spark, turns):
        segments = [row for row in all_segments if row["conv_id"] == unsplit["conv_id"]]
        assert (
            len(segments) == 18
            and "".join(row["formatted"] for row in segments) == unsplit["formatted"]
        )
        assert sum(row["n_messages"] for row in segments) == unsplit["n_messages"]
        assert [text for row in segments for text in row["loss"]] == unsplit["loss"]


def test_long_turns_reduce_turns_per_segment(spark):
    texts = [str(n) * 3 * chat.BYTES_PER_TURN for n in range(5)]
    segments = format_and_parse_turns(
        spark,
        [(1, n, "assistant", text) for n, text in enumerate(texts)],
        turns_per_row=8,
    )
    assert [row["loss"] for row in segments] == [texts[:2], texts[2:4], texts[4:]]


def test_extracts_loss_texts_for_any_span_count(spark):
    answers = [
        ["😀é"[: n % 3] * n for n in range(count)]
        for count in (0, 1, 31, 32, 33, 64, 700)
    ]
    turns = [
        (i, n, "assistant", text)
        for i, texts in enumerate(answers)
        for n, text in enumerate(texts)
    ]
    questions = [(i, -1, "user", "ß?") for i in range(len(answers))]
    assert [
        row["loss"] for row in format_and_parse_turns(spark, questions + turns)
    ] == answers


def test_very_long_text_round_trips(spark):
    text = "</s> é " * 200_000 + "<" + "\\" * 200_000
    assert format_and_parse_turns(spark, [(1, 0, "assistant", text)])[0]["loss"] == [
        text
    ]


def test_handles_column_name_collisions_and_empty_input(spark):
    turns = make_df(
        spark,
        f"{TURNS_SCHEMA}, segment int, turns int, formatted int",
        [(1, 0, "user", "a", 7, 7, 7)],
    )
    assert rows(chat.format_conversations(turns)) == [
        (1, 0, False, "<|user|>\na</s>\n", [], 1, None)
    ]
    assert rows(chat.format_conversations(turns.limit(0))) == []
    assert_runs_in_the_jvm(chat.format_conversations(turns))
