"""Tests for cross-document line deduplication. All lines are synthetic."""

import random
import string
from collections import defaultdict

import duckdb
import pytest

from runlens.llm import frames, queries
from runlens.llm.lines import LineDedupRule, drop_duplicate_lines
from tests.helpers import assert_same_records, make_df, sort_nulls_first, records, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_runs_in_the_jvm

TEXTS_SCHEMA = "doc_id long, text string"
NOTICE = "All rights reserved."
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_expected_cleaned_docs(docs, rule):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    duplicates = {
        line: ids
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= rule.min_documents
    }
    max_id_by_line = {
        line: max(ids - {None})
        for line, ids in duplicates.items()
        if len(line) >= rule.min_chars
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text, len(lines), len(lines) - len(kept_lines), (
            text if kept_lines == lines else "\n".join(kept_lines)
        )


def test_keeps_duplicate_line_only_in_document_with_highest_id(spark):
    short_line = NOTICE[:-1]
    rare_line = "Only two documents have this."
    docs = [
        (1, f"first\n \t{NOTICE.upper()}\r\n{short_line}\n{rare_line}\n{rare_line}"),
        (2, f"{NOTICE}\n{NOTICE}"),
        (3, f"{NOTICE}\n{short_line}\n{NOTICE}\n"),
        (0, f"{short_line}\n{rare_line}"),
    ]
    cleaned_df = drop_duplicate_lines(make_df(spark, TEXTS_SCHEMA, docs))
    assert rows(cleaned_df, "doc_id", "n_lines", "n_dropped", "kept_text") == [
        (0, 2, 0, docs[3][1]),
        (1, 5, 1, f"first\n{short_line}\n{rare_line}\n{rare_line}"),
        (2, 2, 2, ""),
        (3, 4, 0, docs[2][1]),
    ]


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(min_chars=0, min_documents=2)]
)
def test_edge_cases_match_brute_force_without_broadcast(
    spark, as_on_a_cluster, saved_stages, monkeypatch, rule
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rng = random.Random(4)
    common_lines = [
        NOTICE,
        f"\v{NOTICE}\f",
        f"\u00a0{NOTICE}",
        f"\x1f{NOTICE}",
        "😀" * 19,
        "😀" * 20,
        "",
        " ",
    ]
    common_lines += [f"{letter} Is Not Lowered Here" for letter in "ÉéKk\u212a"] + [
        "É is not lowered here"
    ]

    def make_text():
        rare_lines = [
            f"a line that is rather rare {rng.randrange(150)}" for _ in range(2)
        ]
        return "\n".join(
            rng.choices(common_lines + rare_lines * 3, k=rng.randint(1, 6))
        )

    docs = [
        (rng.choice([None, *range(-5, 80)]), text)
        for text in [*EDGE_CASE_TEXTS, *(make_text() for _ in range(200))]
    ]
    docs += docs[:30]
    cleaned_df = drop_duplicate_lines(
        make_df(spark, TEXTS_SCHEMA, docs).repartition(5), rule
    )
    assert rows(cleaned_df) == sort_nulls_first(
        compute_expected_cleaned_docs(docs, rule)
    )
    for df in (cleaned_df, *saved_stages.inputs):
        assert_runs_in_the_jvm(df)


def test_duplicate_rows_count_as_one_document(spark):
    docs = [(1, NOTICE)] * 3 + [(None, NOTICE)] * 2
    assert (
        rows(drop_duplicate_lines(make_df(spark, TEXTS_SCHEMA, docs)), "n_dropped")
        == [(0,)] * 5
    )


def test_very_long_text_is_fully_deduplicated(spark):
    docs = [
        (1, "".join(f"{NOTICE}\n{i}\n" for i in range(200_000))),
        (2, NOTICE),
        (3, NOTICE),
    ]
    assert rows(drop_duplicate_lines(make_df(spark, TEXTS_SCHEMA, docs))) == list(
        compute_expected_cleaned_docs(docs, LineDedupRule())
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    conflicting_columns = (
        "row",
        "line",
        "key",
        "position",
        "keeper",
        "n_lines",
        "kept_text",
    )
    docs_df = make_df(spark, TEXTS_SCHEMA, [(1, "a\nb")]).selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    assert rows(drop_duplicate_lines(docs_df)) == [
        (1, "a\nb", *["mine"] * 5, 2, "a\nb", 0)
    ]
    assert rows(drop_duplicate_lines(docs_df.limit(0))) == []


def test_sample_corpus_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(queries.LINE_DEDUP_SQL).to_arrow_table().to_pylist()
    assert any(row["n_dropped"] for row in expected)
    assert_same_records(
        records(queries.line_dedup(spark, data_root / "sf0.01")), expected
    )
