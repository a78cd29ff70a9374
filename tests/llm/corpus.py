"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.helpers import make_df, plan_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\u00a0b\u2003c\x1fd\x85e",
    "😀 𝒳 é\u0301 \x00 nul",
    "\n\nx\n\n",
]


def documents(spark, texts, source="web"):
    """Build a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, "en", source, len(text or "")) for i, text in enumerate(texts)],
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count)) + "."


def edited(words, seed, n_edits):
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions and return the joined text."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(
            rng.random(), rng.randint(0, 1)
        )
    return " ".join(words)


def read_sample_rows(data_root, table, scale="sf0.01"):
    return pq.read_table(data_root / scale / f"{table}.parquet").to_pylist()


def assert_runs_in_the_jvm(result):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(result))
