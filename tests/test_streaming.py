"""Streaming jobs must match the batch result regardless of arrival order, crashes and restarts."""

import gc
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from runlens.plans.latest import deduplicate_rows
from runlens.queries import streams
from runlens.session import settings
from runlens.sources.store import Table
from runlens.sources.tables import read_table
from runlens.streaming import api_errors, catalog, changes, incidents, runs
from runlens.streaming.feeds import start_parquet_sink, follow, replay
from tests.helpers import at, attempt, corrupt_files, make_df, records, rows, run

# Each entry: (query whose SQL defines the expected result, source tables, job starter, output reader).
JOBS = [
    (
        streams.stream_run_state,
        ["run_snapshots"],
        runs.start_run_state,
        runs.read_run_state,
    ),
    (
        streams.stream_hourly_metrics,
        ["run_snapshots"],
        runs.start_hourly_metrics,
        runs.read_hourly_metrics,
    ),
    (
        streams.stream_status_counts,
        ["run_snapshots"],
        runs.start_status_counts,
        runs.read_status_counts,
    ),
    (
        streams.stream_stalled_runs,
        ["run_snapshots"],
        runs.start_stalled_runs,
        runs.read_stalled_runs,
    ),
    (
        streams.stream_connection_incidents,
        ["activity_runs"],
        incidents.start_incidents,
        incidents.read_incidents,
    ),
    (
        streams.stream_catalog_sync,
        ["artifact_changes"],
        catalog.start_catalog_sync,
        catalog.read_catalog,
    ),
    (
        streams.stream_api_error_rate,
        ["log_lines"],
        api_errors.start_api_error_rate,
        api_errors.read_api_error_rate,
    ),
    (
        streams.stream_failed_run_activities,
        ["run_snapshots", "activity_runs"],
        runs.start_failed_attempts,
        runs.read_failed_attempts,
    ),
]


def append_batch(batch_df, path) -> None:
    batch_df.coalesce(1).write.mode("append").parquet(str(path))


def crash_after_next_publish(patch) -> None:
    original_publish = Table._publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise InterruptedError("crash staged by the test")

    patch.setattr(Table, "_publish", publish_and_crash)


def test_emits_one_alert_per_failed_run_from_a_failed_poll(spark, messy_dir):
    alerts_df = streams.stream_failure_alerts(spark, messy_dir)
    failed_polls = set(
        rows(
            read_table(spark, messy_dir, "run_snapshots").where("status = 'Failed'"),
            *alerts_df.columns,
        )
    )
    assert set(rows(alerts_df)) <= failed_polls
    assert rows(alerts_df, "run_id") == sorted({poll[:1] for poll in failed_polls})


def test_crash_recovery_does_not_duplicate_or_modify_alerts(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        runs.start_failure_alerts(
            follow(spark, tmp_path / "in", "run_snapshots"), tmp_path
        ).awaitTermination()

    for polls in (
        [run("a", "Failed", poll_id=5)],
        [run("a", "Failed", poll_id=1), run("b", "Failed", poll_id=6)],
    ):
        append_batch(make_df(spark, "run_snapshots", polls), tmp_path / "in")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            crash_after_next_publish(patch)
            run_stream()
        run_stream()
    assert rows(runs.read_failure_alerts(spark, tmp_path), "run_id", "poll_id") == [
        ("a", 5),
        ("b", 6),
    ]


def test_stalled_runs_update_as_time_advances(spark, tmp_path):
    def ingest_and_read_stalled_runs(poll: dict) -> list[tuple]:
        append_batch(make_df(spark, "run_snapshots", [poll]), tmp_path / "in")
        runs.start_stalled_runs(
            follow(spark, tmp_path / "in", "run_snapshots"), tmp_path
        ).awaitTermination()
        return rows(runs.read_stalled_runs(spark, tmp_path), "run_id")

    in_progress_poll = run(
        "a", "InProgress", last_updated=at(1), received_at=at(1, 1), poll_id=1
    )
    assert ingest_and_read_stalled_runs(in_progress_poll) == []
    assert ingest_and_read_stalled_runs(
        run("b", last_updated=at(1, 2), received_at=at(1, 2), poll_id=2)
    ) == [("a",)]
    assert (
        ingest_and_read_stalled_runs(
            run("a", last_updated=at(1, 0.5), received_at=at(1, 3), poll_id=3)
        )
        == []
    )
    assert ingest_and_read_stalled_runs(in_progress_poll) == []


def test_late_failure_merges_two_incidents(spark, tmp_path):
    def ingest_and_read_incidents(*hours: float) -> list[tuple]:
        failures = [
            attempt(
                str(hour),
                status="Failed",
                linked_service_name="lake",
                activity_run_end=at(1, hour),
            )
            for hour in hours
        ]
        append_batch(make_df(spark, "activity_runs", failures), tmp_path / "in")
        incidents.start_incidents(
            follow(spark, tmp_path / "in", "activity_runs"), tmp_path
        ).awaitTermination()
        return rows(
            incidents.read_incidents(spark, tmp_path),
            "first_failure",
            "failures",
            "runs_hit",
        )

    assert ingest_and_read_incidents(23, 23.5, 24.5, 25, 90) == [
        (at(1, 23), 2, 1),
        (at(1, 24.5), 2, 1),
        (at(1, 90), 1, 1),
    ]
    assert ingest_and_read_incidents(24, 25) == [(at(1, 23), 5, 1), (at(1, 90), 1, 1)]


def test_replay_streams_all_rows_in_multiple_batches(spark, data_root, tmp_path):
    batch_sizes = []
    writer = replay(spark, data_root / "sf0.001", "run_snapshots").writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes)
        == read_table(spark, data_root / "sf0.001", "run_snapshots").count()
    )


def test_run_moves_between_hourly_buckets_without_a_runs_table(spark, tmp_path):
    def ingest_polls(*polls: dict) -> None:
        append_batch(make_df(spark, "run_snapshots", polls), tmp_path / "in")
        runs.start_hourly_metrics(
            follow(spark, tmp_path / "in", "run_snapshots"), tmp_path
        ).awaitTermination()

    ingest_polls(
        run("a", "Queued", last_updated=at(1), poll_id=1),
        run("b", last_updated=at(5), poll_id=2),
    )
    ingest_polls(run("a", last_updated=at(9), poll_id=3))
    assert rows(
        runs.read_hourly_metrics(spark, tmp_path), "hour_start", "total_runs"
    ) == [(at(5), 1), (at(9), 1)]
    assert {path.name for path in tmp_path.iterdir()} == {"in", "hours", "_checkpoint"}


def test_only_newer_polls_emit_changes_with_before_and_after_state(spark, tmp_path):
    def ingest_polls(polls: list[dict]):
        append_batch(make_df(spark, "run_snapshots", polls), tmp_path / "in")
        query = runs.start_run_changes(
            follow(spark, tmp_path / "in", "run_snapshots"), str(tmp_path)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    precise_timestamp = at(2) + timedelta(microseconds=1)
    pre_epoch_poll = run("b", "{odd}", last_updated=at(-30_000), poll_id=2)
    ingest_polls([run("a", "Queued", poll_id=1), pre_epoch_poll])
    hot_key_polls = [
        run("a", last_updated=precise_timestamp, duration_ms=2**62 + 1, poll_id=i)
        for i in range(3, 30_000)
    ]
    assert (
        ingest_polls(
            [*hot_key_polls, run("b", poll_id=9), pre_epoch_poll]
        ).numRowsUpdated
        == 1
    )
    columns = (
        "run_id",
        "before.status",
        "after.status",
        "after.last_updated",
        "after.duration_ms",
        "after.poll_id",
    )
    assert rows(
        runs.read_run_changes(spark, tmp_path).select(*columns).toDF(*"abcdef")
    ) == [
        ("a", None, "Queued", None, None, 1),
        ("a", "Queued", "Succeeded", precise_timestamp, 2**62 + 1, 29_999),
        ("b", None, "{odd}", at(-30_000), None, 2),
    ]


@pytest.mark.parametrize(
    ("start", "read", "counted"),
    [
        (runs.start_status_counts, runs.read_status_counts, "sum(runs)"),
        (runs.start_hourly_metrics, runs.read_hourly_metrics, "sum(total_runs)"),
        (runs.start_run_changes, runs.read_run_changes, "count(*)"),
    ],
)
def test_python_worker_buffering_is_bounded_for_new_and_unchanged_runs(
    spark, tmp_path, monkeypatch, start, read, counted
):
    original_advance = changes._advance
    log_path = tmp_path / "frames"

    def count_dataframes_and_advance(key, polls, state):
        if key[0].endswith("00"):
            gc.collect()
            with log_path.open("a") as log_file:
                print(
                    sum(type(obj) is pd.DataFrame for obj in gc.get_objects()),
                    file=log_file,
                )
        return original_advance(key, polls, state)

    monkeypatch.setattr(changes, "_advance", count_dataframes_and_advance)
    original_batch_size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    polls = [run(f"{i:04d}", last_updated=at(1), poll_id=i) for i in range(1500)]
    for scenario in ("new", "unchanged"):
        log_path.write_text("")
        append_batch(make_df(spark, "run_snapshots", polls), tmp_path / "in")
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            start(
                follow(spark, tmp_path / "in", "run_snapshots"), str(tmp_path)
            ).awaitTermination()
        assert max(map(int, log_path.read_text().split())) < 750, scenario
        assert rows(read(spark, tmp_path).selectExpr(counted)) == [(1500,)]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        == original_batch_size
    )


def test_hot_key_polls_are_merged_across_batches_with_bounded_buffering():
    polls = pa.table(
        {"run_id": ["hot"] * 30_000, "entry": [f"{i:0200d}" for i in range(30_000)]}
    )
    latest_entries = pa.Table.from_batches(
        changes._get_latest_entries(iter(polls.to_batches(100)))
    )
    assert 1 < len(latest_entries) < 10
    assert max(latest_entries["entry"].to_pylist()) == f"{29_999:0200d}"


def test_late_failure_does_not_reprocess_later_partitions(spark, tmp_path):
    def ingest_failures(*end_times) -> None:
        failures = [
            attempt(
                str(t), status="Failed", linked_service_name="lake", activity_run_end=t
            )
            for t in end_times
        ]
        append_batch(make_df(spark, "activity_runs", failures), tmp_path / "in")
        incidents.start_incidents(
            follow(spark, tmp_path / "in", "activity_runs"), tmp_path
        ).awaitTermination()

    ingest_failures(at(1, 12), at(5), at(9, 12))
    corrupt_files(tmp_path, "failures/*/day=2024-01-05/*.parquet")
    ingest_failures(at(1, 11.5), at(9, 12.5))
    actual = rows(
        incidents.read_incidents(spark, tmp_path), "first_failure", "failures"
    )
    assert actual == [(at(1, 11.5), 2), (at(5), 1), (at(9, 12), 2)]


def test_hot_key_rows_are_deduplicated_before_the_state_store(spark, tmp_path):
    spark.range(50_000).selectExpr("'hot' AS run_id").write.parquet(
        str(tmp_path / "in")
    )
    deduplicated_df = deduplicate_rows(
        follow(spark, tmp_path / "in", "run_snapshots").select("run_id")
    )
    query = start_parquet_sink(deduplicated_df, "once", str(tmp_path), None)
    query.awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "once"))) == [("hot",)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 100
    )
