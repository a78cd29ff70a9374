"""Tests for computing digests of formatted conversations segment by segment. All turns are synthetic."""

import hashlib
import random

from runlens.llm.chat import format_conversations
from runlens.llm.chat_digests import digest_conversations
from tests.helpers import make_df, rows


def test_digests_are_independent_of_segment_boundaries(spark, for_few_rows):
    rng = random.Random(9)
    roles = ["assistant", "assistant", "user", "more", "", "<|>"]
    texts = ["", "\n", "<|more|>", "</s>\n", "😀", "a<"]
    turns = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in (2, 3, 90)
        for turn in range(conv_id)
    ]
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string", turns
    )
    segments = format_conversations(turns_df, turns_per_row=3)
    for conv_id, *actual in rows(
        digest_conversations(segments),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_sha256",
    ):
        conv_turns = [
            (role, text)
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert actual == [
            conv_id,
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (transcript, loss_text)
            ),
        ]
