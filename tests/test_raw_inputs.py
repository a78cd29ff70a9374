"""Loading logs and pages must avoid redundant shuffling and parsing of raw text. All input files are synthetic."""

import json

import pytest

from runlens.jobs import ingest
from runlens.operators.ingest import check_listing_completeness
from runlens.plans import joins, latest
from runlens.session import settings
from runlens.sources import logs, pages
from tests.helpers import make_df, sort_nulls_first, sum_plan_metric, plan_of, rows

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "1",
}


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def split_into_files(df, output_dir):
    df.repartition(4).write.parquet(str(output_dir))
    return df.sparkSession.read.parquet(str(output_dir))


def count_shuffled_rows(df) -> int:
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_line_numbers_continue_across_file_splits(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    files = {
        ("busy", "combined.log"): [
            "é" * 9000 if n == 700 else f"line {n}" * (n % 4) for n in range(2000)
        ],
        ("busy", "error.log"): ["same"] * 900,
        ("quiet", "combined.log"): ["only"],
        ("silent", "combined.log"): [],
    }
    for (host, name), lines in files.items():
        write_file(tmp_path / host / name, "".join(f"{line}\n" for line in lines))
    with settings(spark, SMALL_PARTITIONS_CONF):
        numbered_df = logs.read_log_files(spark, str(tmp_path))
    assert rows(numbered_df) == [
        (*file, *line) for file, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_raw_lines_are_not_shuffled_before_parsing(
    spark, tmp_path, saved_stages, as_on_a_cluster
):
    write_file(tmp_path / "h" / "combined.log", "{}\n" * 5000)
    with settings(spark, SMALL_PARTITIONS_CONF):
        lines_df = logs.get_main_log_lines(logs.read_log_files(spark, str(tmp_path)))
    assert lines_df.count() == 5000
    assert (
        count_shuffled_rows(lines_df)
        == count_shuffled_rows(saved_stages.inputs[0])
        == 0
    )
    assert not any(
        "text:string" in plan_of(stage_df) for stage_df in saved_stages.inputs[1:]
    )


def test_only_duplicate_exported_lines_are_shuffled(
    spark, tmp_path, saved_stages, as_on_a_cluster
):
    unique = [
        (f"h{n % 2}", "combined.log", n // 2, json.dumps({"message": f"m{n}"}))
        for n in range(10_000)
    ]
    lines_df = split_into_files(
        make_df(spark, "log_lines", [*unique, *unique[:20], *unique[:1] * 5000]),
        tmp_path / "lines",
    )
    assert 20 <= count_shuffled_rows(logs.get_main_log_lines(lines_df)) < 60
    assert "line:string" not in plan_of(saved_stages.inputs[0])
    stored_df = ingest.ingest_log(lines_df, str(tmp_path / "out"))
    assert rows(stored_df, "message") == sort_nulls_first(
        (f"m{n}",) for n in range(10_000)
    )


@pytest.mark.parametrize("most_keys", [0, 100])
def test_deduplicate_wide_rows_removes_only_exact_duplicates(
    spark, tmp_path, monkeypatch, most_keys
):
    monkeypatch.setattr(latest, "_MOST_REPEATED_KEYS", most_keys)
    data = [
        (None, "a"),
        (None, "a"),
        (None, None),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (2, None),
        (3, "a"),
    ]
    stored_df = split_into_files(
        make_df(spark, "key long, value string", data), tmp_path / "table"
    )
    assert rows(latest.deduplicate_wide_rows(stored_df, ["key"])) == sort_nulls_first(
        set(data)
    )
    assert (
        rows(latest.deduplicate_wide_rows(stored_df.filter("key > 3"), ["key"])) == []
    )


def test_loading_and_completeness_check_each_scan_page_files_once(
    spark, tmp_path, saved_stages
):
    # The second listing is missing page 4, and the third starts right after a page that still has a nextLink.
    next_links = {(1, 1): "a", (1, 2): None, (3, 3): "b", (3, 5): "c", (6, 6): None}
    for (first_page, page_no), next_link in next_links.items():
        body = json.dumps({"value": [{"name": f"n{page_no}"}], "nextLink": next_link})
        write_file(
            tmp_path / "datasets" / str(first_page) / f"page-{page_no}.json", body
        )
    pages_df = pages.read_page_files(spark, str(tmp_path))
    assert (
        plan_of(
            pages.explode_records(pages_df, ["datasets"], pages.ARTIFACT_FIELDS)
        ).count("FileScan text")
        == 1
    )
    outcomes = rows(
        check_listing_completeness(pages_df), "outcome", "pages", "stop_link"
    )
    assert outcomes == [
        ("broken", 1, "b"),
        ("complete", 1, None),
        ("complete", 2, None),
    ]
    (scan_plan,) = [
        plan for plan in map(plan_of, saved_stages.inputs) if "FileScan text" in plan
    ]
    assert scan_plan.count("FileScan text") == 1 and "Exchange" not in scan_plan
