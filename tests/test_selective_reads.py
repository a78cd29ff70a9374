"""Selective queries and small batches must avoid scanning, or at least shuffling, most of a stored table."""

import json

import pytest
from pyspark.sql import functions as F

from runlens.jobs import details, history, ingest, lookups
from runlens.jobs.paging import seek_page
from runlens.operators import runs, saved_queries
from runlens.plans import joins, latest
from runlens.session import settings
from runlens.sources.store import Table
from runlens.sources.tables import read_table, read_tables
from tests.helpers import (
    at,
    attempt,
    corrupt_files,
    make_df,
    sum_plan_metric,
    plan_of,
    records,
    rows,
    run,
)

# Keep row groups as small relative to the test tables as they are in a large store.
SMALL_ROW_GROUPS_CONF = {
    "parquet.block.row.count.limit": "100",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
RUNS = [
    run(f"r{i * 7919 % 20_000:05}", last_updated=at(1, i / 50)) for i in range(20_000)
]
ATTEMPTS = [
    attempt(
        f"a{i}",
        pipeline_run_id=RUNS[i // 2]["run_id"],
        activity_run_start=at(1, i / 50),
    )
    for i in range(20_000)
]


def count_scanned_rows(df) -> int:
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


def stored_history(history_df, location):
    history.merge_snapshots(
        make_df(history_df.sparkSession, "run_snapshots", []), location, history_df
    )
    return Table(history_df.sparkSession, location)


def make_range_requests(spark, *ranges):
    requests = [
        dict(zip(("lastUpdatedAfter", "lastUpdatedBefore"), bounds, strict=True))
        for bounds in ranges
    ]
    return make_df(
        spark,
        "run_queries",
        enumerate(json.dumps(req, default=lambda t: t.isoformat()) for req in requests),
    )


@pytest.fixture(scope="module")
def large_history(spark, tmp_path_factory):
    with settings(spark, SMALL_ROW_GROUPS_CONF):
        return stored_history(
            make_df(spark, "run_history", RUNS), tmp_path_factory.mktemp("history")
        )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("details")
    tables = {
        "run_history": RUNS,
        "activity_runs": ATTEMPTS + ATTEMPTS[:200],
        "trigger_runs": [],
    }
    with settings(spark, SMALL_ROW_GROUPS_CONF):
        details.publish_run_details(
            *(make_df(spark, *table) for table in tables.items()), store_dir
        )
    return store_dir


def test_run_lookup_prunes_row_groups(large_history):
    result_df = lookups.show_run(large_history.read(), RUNS[777]["run_id"])
    assert rows(result_df, "last_updated") == [(RUNS[777]["last_updated"],)]
    # With sorting alone, the scan would still read one row group from each of the 17 day partitions.
    assert 0 < count_scanned_rows(result_df) <= 200


def test_attempt_lookup_prunes_row_groups(spark, tmp_path):
    with settings(spark, SMALL_ROW_GROUPS_CONF):
        initial_df = make_df(spark, "activity_runs", ATTEMPTS)
        stored_df = ingest.ingest_attempts(
            make_df(spark, "list_pages", []), tmp_path, initial_df
        )
    result_df = lookups.show_attempts(stored_df, RUNS[777]["run_id"])
    assert rows(result_df, "activity_run_id") == [("a1554",), ("a1555",)]
    assert 0 < count_scanned_rows(result_df) <= 200


def test_run_details_lookup_reads_one_bucket(spark, store):
    details_df, attempts_df = details.show_run_details(spark, store, RUNS[77]["run_id"])
    assert rows(details_df, "last_updated", "attempts") == [
        (RUNS[77]["last_updated"], 2)
    ]
    assert rows(attempts_df, "activity_run_id") == [("a154",), ("a155",)]
    for df in (details_df, attempts_df):
        assert len(df.inputFiles()) == 1 and count_scanned_rows(df) <= 200
    _, filtered_df = details.show_run_details(
        spark, store, RUNS[77]["run_id"], start=ATTEMPTS[155]["activity_run_start"]
    )
    assert rows(filtered_df, "activity_run_id") == [("a155",)]
    assert all(df.isEmpty() for df in details.show_run_details(spark, store, "ünknown"))


def test_run_details_page_scans_few_extra_rows(spark, store):
    page_df = details.page_run_details(
        spark, store, RUNS[2349]["last_updated"], RUNS[2349]["run_id"]
    )
    assert [row["run_id"] for row in records(page_df)] == [
        row["run_id"] for row in RUNS[2350:2450]
    ]
    assert len(page_df.inputFiles()) == 2 and count_scanned_rows(page_df) <= 300


def test_publish_is_idempotent_after_interruption(
    spark, messy_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    tables = read_tables(
        spark, messy_dir, "run_history", "activity_runs", "trigger_runs"
    )
    expected = rows(details.publish_run_details(*tables, tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(details, "_publish_by_id", interrupt)
        details.publish_run_details(*tables, tmp_path)
    assert rows(details.publish_run_details(*tables, tmp_path)) == expected
    assert rows(details.page_run_details(spark, tmp_path, page_size=10_000)) == expected
    assert rows(Table(spark, tmp_path / "attempts").read().drop("bucket")) == rows(
        tables[1].distinct()
    )


def test_publish_shuffles_attempts_only_for_bucketing(spark, tmp_path, monkeypatch):
    shuffled_rows = {}
    original_replace = Table.replace

    def count_and_replace(table, df, **kwargs):
        shuffled_rows[table.folder.location.rpartition("/")[2]] = sum_plan_metric(
            df, "Exchange", "shuffleRecordsWritten"
        )
        return original_replace(table, df, **kwargs)

    monkeypatch.setattr(Table, "replace", count_and_replace)
    attempts = [
        attempt(f"a{n}", pipeline_run_id=RUNS[n % 20]["run_id"]) for n in range(5000)
    ]
    tables = {
        "run_history": RUNS[:20],
        "activity_runs": attempts + attempts[:10],
        "trigger_runs": [],
    }
    published_df = details.publish_run_details(
        *(make_df(spark, *table) for table in tables.items()), tmp_path
    )
    assert rows(published_df, "attempts") == [(250,)] * 20
    assert shuffled_rows["attempts"] < 100 and shuffled_rows["timeline"] < 100


@pytest.mark.parametrize("most_repeated_keys", [0, 100])
def test_publish_handles_null_and_duplicate_attempt_ids(
    spark, tmp_path, monkeypatch, for_few_rows, most_repeated_keys
):
    monkeypatch.setattr(latest, "_MOST_REPEATED_KEYS", most_repeated_keys)
    attempts = [
        attempt("alone", "last", activity_run_start=at(2)),
        attempt("orphan", pipeline_run_id=None),
    ]
    attempts += [attempt("copied"), attempt(None), attempt(None, status="Failed")] * 2
    attempts += [attempt("two inputs", input=text) for text in ("1", None)]
    attempts += [attempt("two states", status=status) for status in ("Failed", None)]
    tables = {
        "run_history": [run("r1"), run("r2"), run(None)],
        "activity_runs": attempts,
        "trigger_runs": [],
    }
    published_df = details.publish_run_details(
        *(make_df(spark, *table) for table in tables.items()), tmp_path
    )
    actual = rows(
        published_df, "run_id", "attempts", "failed_attempts", "last_activity_name"
    )
    assert actual == [(None, 0, 0, None), ("r1", 7, 2, "last"), ("r2", 0, 0, None)]
    stored_df = Table(spark, tmp_path / "attempts").read().drop("bucket")
    assert rows(stored_df) == rows(make_df(spark, "activity_runs", attempts).distinct())


def test_seek_pagination_returns_each_run_once(
    spark, messy_dir, tmp_path, for_few_rows
):
    history_df = read_table(spark, messy_dir, "run_history")
    table = stored_history(history_df, tmp_path)
    seen = []
    cursor = None
    while page := records(seek_page(table, cursor, page_size=history_df.count() // 8)):
        seen += [row["run_id"] for row in page]
        cursor = runs.Cursor(page[-1]["last_updated"], page[-1]["run_id"])
    assert cursor.last_updated is None
    assert seen == [
        row["run_id"] for row in records(runs.next_page(history_df, page_size=10_000))
    ]


def test_seek_page_reads_only_required_partitions(spark, tmp_path, for_few_rows):
    dated_runs = [
        run(f"{day}{suffix}", last_updated=at(day))
        for day in (1, 2, 4, 5, 6)
        for suffix in "ab"
    ]
    table = stored_history(
        make_df(spark, "run_history", [*dated_runs, run("undated")]), tmp_path
    )
    for day in ("2024-01-01", "2024-01-06", "__HIVE*"):
        corrupt_files(tmp_path, f"*/day={day}/*.parquet")
    assert rows(seek_page(table, runs.Cursor(at(2), "2a"), 5), "run_id") == list(
        zip(["2b", "4a", "4b", "5a", "5b"])
    )


def test_time_bounded_requests_prune_partitions(spark, tmp_path, for_few_rows):
    dated_runs = [run(f"r{day}", last_updated=at(day)) for day in range(1, 10)]
    table = stored_history(
        make_df(spark, "run_history", [*dated_runs, run("undated")]), tmp_path
    )
    for day in ("2024-01-0[2678]", "__HIVE*"):
        corrupt_files(tmp_path, f"*/day={day}/*.parquet")
    ranges = [
        (None, at(2)),
        (at(3), at(5, 1)),
        (at(4), at(4, 1)),
        (at(9), None),
        (at(8), at(6)),
        ("unreadable", None),
    ]
    result_df = saved_queries.execute_queries(
        make_range_requests(spark, *ranges), table.read()
    )
    expected = [
        (0, "r1"),
        (1, "r3"),
        (1, "r4"),
        (1, "r5"),
        (2, "r4"),
        (3, "r9"),
        (5, None),
    ]
    assert rows(result_df, "query_id", "run_id") == expected


def test_saved_queries_return_same_results_on_stored_history(
    spark, messy_dir, tmp_path
):
    requests_df, history_df = read_tables(
        spark, messy_dir, "run_queries", "run_history"
    )
    stored_df = stored_history(history_df, tmp_path).read()
    assert rows(saved_queries.execute_queries(requests_df, stored_df)) == rows(
        saved_queries.execute_queries(requests_df, history_df)
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(joins.BROADCAST_BYTES, "BroadcastHashJoin"), (1000, "SortMergeJoin")],
)
def test_open_ended_ranges_use_few_probes_and_choose_join_by_size(
    spark, monkeypatch, limit, join
):
    plans = []
    join_sides = []
    original_number_rows = saved_queries.number_rows

    def capture_plan(matches_df, *args, **kwargs):
        plans.append(plan_of(matches_df))
        return original_number_rows(matches_df, *args, **kwargs)

    def capture_join_side(df, size_bytes):
        join_sides.append((df, size_bytes))
        return joins.by_size(df, size_bytes)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(saved_queries, "number_rows", capture_plan)
    monkeypatch.setattr(saved_queries, "by_size", capture_join_side)
    history_df = make_df(
        spark,
        "run_history",
        [run(f"r{day}", last_updated=at(day)) for day in range(11_000)],
    )
    start_days = (0, 5000, 10_990)
    result_df = saved_queries.execute_queries(
        make_range_requests(spark, *((at(day), None) for day in start_days)), history_df
    )
    assert rows(result_df.groupBy("query_id").count()) == [
        (n, 11_000 - day) for n, day in enumerate(start_days)
    ]
    [(probes_df, size_bytes)] = join_sides
    assert max(count for _, count in rows(probes_df.groupBy("query_id").count())) <= 9
    assert (
        size_bytes / 2
        <= probes_df.agg(joins.estimate_join_bytes(probes_df)).first()[0]
        <= size_bytes
    )
    assert "lambda" not in plans[0]
    assert [
        name for name in ("BroadcastHashJoin", "SortMergeJoin") if name in plans[0]
    ] == [join]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    stored_df = spark.range(1_000_000).selectExpr("nullif(string(id), '0') AS key")
    is_in_batch = F.expr("key IS NULL OR key LIKE '%7'")
    filtered_df = joins.bloom_filter_by_keys(
        stored_df, stored_df.filter(is_in_batch), ["key"]
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(is_in_batch), F.count_if(~is_in_batch)
    ).first()
    assert true_positives == 100_001 and false_positives < 100


def test_merging_small_batch_does_not_shuffle_history(
    spark, tmp_path, saved_stages, as_on_a_cluster
):
    stored_history(make_df(spark, "run_history", RUNS), tmp_path)
    snapshots = [
        run(run_id, "Failed", last_updated=at(30), poll_id=1)
        for run_id in (RUNS[5]["run_id"], "new")
    ]
    merged_df = history.merge_snapshots(
        make_df(spark, "run_snapshots", snapshots), tmp_path
    )
    assert rows(merged_df.groupBy("action").count()) == [
        ("inserted", 1),
        ("kept", 19_999),
        ("updated", 1),
    ]
    assert (
        0
        < sum_plan_metric(saved_stages.inputs[-1], "Exchange", "shuffleRecordsWritten")
        < 20
    )
