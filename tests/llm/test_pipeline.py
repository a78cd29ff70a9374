"""End-to-end tests for the corpus pipeline. The documents and the password in them are synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import make_df, records, rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text, split_words

CONFLICTING_COLUMNS = (
    "kept",
    "clean_text",
    "component_id",
    "secrets",
    "size",
    "row",
    "n_tokens",
)


def run(spark, folder, docs):
    input_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, None, source, None) for i, text, source in docs],
    )
    input_df = input_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    input_df.write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    stage_outputs = [
        spark.read.parquet(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_outputs[:-1])
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text = random_text(1, 200)
    secret_template = f"{random_text(2, 50)} password={{}} {random_text(3, 50)}"
    docs = [
        (1, f"{text}\nHome | News | Shop", "a"),
        (2, text, "a"),
        (3, f"{text} One more.", "b"),
        (4, secret_template.format("5be1c9a07d3f42e8b6"), None),
        (5, "buy now " * 50, "a"),
        (6, None, "a"),
        (7, "", None),
        (8, random_text(4, 50_000), "b"),
        (8, random_text(4, 50_000), "b"),
        (None, random_text(5, 40), "a"),
    ]
    cleaned_df, deduplicated_df, redacted_df, mixed_df, packed_df = run(
        spark, tmp_path, docs
    )
    assert [i for (i,) in rows(cleaned_df, "doc_id")] == [None, 1, 2, 3, 4, 8, 8]
    assert [i for (i,) in rows(deduplicated_df, "doc_id")] == [None, 1, 4, 8]
    expected_texts = {
        None: random_text(5, 40),
        1: text,
        4: secret_template.format("[REDACTED]"),
        8: random_text(4, 50_000),
    }
    assert dict(rows(redacted_df, "doc_id", "text")) == expected_texts

    mixed_rows = records(mixed_df)
    assert [i for (i,) in rows(mixed_df, "doc_id")] == [None, None, 1, 1, 4, 4, 8]
    assert all(
        row["text"] == expected_texts[row["doc_id"]]
        and row["n_chars"] == len(row["text"])
        for row in mixed_rows
    )
    assert all(
        row[name] == "mine" for row in mixed_rows for name in CONFLICTING_COLUMNS
    )
    assert sum(sum(row["n_tokens"]) for row in records(packed_df)) == sum(
        len(split_words(row["text"])) for row in mixed_rows
    )


def test_packing_stage_preserves_all_words_of_duplicate_documents(spark):
    long_text = random_text(6, 5000)
    docs_df = documents(spark, [long_text, "two words", None])
    batches = records(corpus_pipeline.STAGES[-1][1](spark, docs_df.union(docs_df), ""))
    actual = [
        slot
        for row in batches
        for slot in zip(row["doc_id"], row["token_start"], row["tokens"], strict=True)
    ]
    expected = [
        (0, 0, split_words(long_text)[:4096]),
        (0, 4096, split_words(long_text)[4096:]),
        (1, 0, ["two", "words"]),
    ]
    assert sorted(actual) == sorted(2 * expected)


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        ("near_duplicates", [0, 1, 2, 3, 4]),
        ("secret_scan", [0, 1, 2, 3, 4]),
        ("source_mix", [4, 4]),
    ],
)
def test_standalone_stage_handles_null_and_blank_texts(
    spark, for_few_rows, stage, staying
):
    texts = [None, None, "", " ", "two words"]
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, texts, source=None), ""
    )
    assert rows(result_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in staying
    ]


def test_handles_empty_input(spark, tmp_path):
    assert all(df.isEmpty() for df in run(spark, tmp_path, []))
