"""Tests for batch and streaming ingestion of API pages, run snapshots and log lines."""

from runlens.queries import ingest as Q
from runlens.queries import streams as S
from tests.helpers import (
    artifact,
    at,
    attempt,
    change,
    make_api_attempt,
    make_api_run,
    log_line,
    page,
    run,
)


def test_run_ingestion_keeps_latest_record_and_nulls_invalid_fields(answer):
    fields = {
        "runStart": "2024-01-01T02:00:00+02:00",
        "runEnd": "2024-01-01",
        "durationInMs": "5",
        "isLatest": "true",
    }
    first_page = [
        make_api_run("a", "Failed"),
        make_api_run("b", message="first page"),
        make_api_run("c", parameters=[1], **fields),
    ]
    second_page = [
        make_api_run("a", "Queued"),
        make_api_run("b", message="early"),
        make_api_run("b", message="late"),
        7,
    ]
    pages = [
        page(2, "pipelineRuns", {"value": second_page}),
        page(1, "pipelineRuns", {"value": first_page}),
    ]
    assert answer(Q.ingest_run_pages, list_pages=pages) == [
        ("a", None, "load", "Failed", None, None, None, None, at(30), None, None),
        ("b", None, "load", "Succeeded", None, None, None, "late", at(30), None, None),
        ("c", None, "load", "Succeeded", at(1), None, None, None, at(30), None, None),
    ]


def test_activity_ingestion_keeps_last_fetched_attempt_regardless_of_status(answer):
    updates = [
        make_api_attempt("1", "InProgress", 2, b=None, A=1, input={}),
        make_api_attempt("3", activityName=""),
    ]
    pages = [
        page(2, "activityRuns", {"value": updates}) | {"fetched_at": at(5)},
        page(
            1, "activityRuns", {"value": [make_api_attempt("1"), make_api_attempt("2")]}
        )
        | {"fetched_at": at(25)},
    ]
    loaded = answer(
        Q.ingest_activity_pages,
        "activity_run_id",
        "status",
        "extra_keys",
        list_pages=pages,
    )
    assert loaded == [("1", "InProgress", "A,b"), ("2", "Succeeded", "")]

    existing = [
        attempt("1", duration_ms=5),
        attempt("3", duration_ms=6),
        attempt("3", duration_ms=6),
    ]
    columns = ("activity_run_id", "activity_run_start", "duration_ms", "page_id")
    merged = answer(
        Q.merge_activity_exports, *columns, list_pages=pages, activity_runs=existing
    )
    assert merged == [
        ("1", at(2), None, 2),
        ("2", at(1), None, 1),
        ("3", None, 6, None),
    ]


def test_catalog_is_keyed_by_kind_and_case_sensitive_name(answer):
    records = [
        {"name": "a", "etag": "1"},
        {"name": "a", "id": 7, "properties": {"n": 1}},
        {"name": "A"},
        {"name": ""},
    ]
    pages = [
        page(1, "datasets", {"value": records}),
        page(2, "notebooks", {"value": records[:1]}),
    ]
    pages += [
        page(3, "triggers", {"value": records}),
        page(4, "notebooks", {"value": {}}),
    ]
    assert answer(Q.build_catalog, list_pages=pages) == [
        ("datasets", "A", None, None, None, None),
        ("datasets", "a", None, None, None, '{"n":1}'),
        ("notebooks", "a", None, None, "1", None),
    ]
    assert answer(Q.page_quality, list_pages=pages) == [
        ("datasets", None, 3),
        ("datasets", "missing required fields: name", 1),
        ("notebooks", None, 1),
        ("notebooks", "no value array", 1),
    ]


def test_catalog_sync_deletes_artifact_only_if_all_listings_confirm_absence(answer):
    pages = [
        page(
            1,
            "datasets",
            {"value": [{"name": "new"}, {"id": "/datasets/nameless"}], "nextLink": "2"},
        ),
        page(
            2,
            "datasets",
            {"value": [{"name": "both", "etag": "2"}], "nextLink": ""},
            link="2",
        ),
        page(3, "notebooks", {"value": []}, listing_id=2),
        page(4, "notebooks", {"value": [], "nextLink": "lost"}, listing_id=3),
    ]
    existing = [
        artifact("datasets", name, etag="1") for name in ("both", "gone", "nameless")
    ]
    existing += [
        artifact("notebooks", "unsure"),
        artifact("notebooks", "unsure", id="~larger"),
    ]
    existing.append(artifact("sqlScripts", "s"))
    assert answer(
        Q.sync_catalog_from_listings, artifacts=existing, list_pages=pages
    ) == [
        ("datasets", "both", "replaced", None, "2", 2),
        ("datasets", "gone", "deleted", "/datasets/gone", "1", None),
        ("datasets", "nameless", "kept", "/datasets/nameless", "1", None),
        ("datasets", "new", "inserted", None, None, 1),
        ("notebooks", "unsure", "kept", "/notebooks/unsure", None, None),
        ("sqlScripts", "s", "kept", "/sqlScripts/s", None, None),
    ]


def test_listing_completeness_detects_broken_links_and_pagination_loops(answer):
    def make_page(page_id, listing_id, link, next_link):
        return page(
            page_id,
            "datasets",
            {"value": [None] * page_id, "nextLink": next_link},
            listing_id,
            link,
        )

    pages = [
        make_page(1, 1, None, "b"),
        make_page(2, 1, "b", "lost"),
        make_page(3, 1, "b", None),
        page(4, "datasets", "{", 1, "b"),
    ]
    pages += [
        make_page(5, 2, None, "b"),
        make_page(6, 2, "b", "b"),
        make_page(7, 3, None, "lost"),
        make_page(8, 4, "b", None),
    ]
    assert answer(Q.listing_completeness, list_pages=pages) == [
        (1, "complete", 2, 4, None),
        (2, "loop", 2, 11, "b"),
        (3, "broken", 1, 7, "lost"),
        (4, "broken", 0, 0, None),
    ]


def test_snapshot_merge_replaces_entire_existing_row_on_tie(answer):
    history = [run(run_id, last_updated=at(2), message="stored") for run_id in "abc"]
    snapshots = [
        run(run_id, last_updated=at(day), poll_id=day)
        for run_id, day in (("a", 2), ("b", 1), ("d", 3))
    ]
    tables = {"run_history": history, "run_snapshots": snapshots}
    actual = answer(
        Q.merge_run_snapshots, "run_id", "message", "poll_id", "action", **tables
    )
    assert actual == [
        ("a", None, 2, "updated"),
        ("b", "stored", None, "kept"),
        ("c", "stored", None, "kept"),
        ("d", None, 3, "inserted"),
    ]


REQUEST = {
    "type": "api_call",
    "timestamp": "2024-01-01 00:05:00",
    "duration": "12ms",
    "statusCode": 200,
}
LINES = [
    log_line(
        7,
        {
            "type": "api_error",
            "timestamp": "2024-01-01 00:04:59",
            "duration": "NaNms",
            "statusCode": "500",
        },
    ),
    log_line(2, REQUEST),
    log_line(4, "[]"),
    log_line(1, "plain text", "other"),
    log_line(3, REQUEST, file_name="error.log"),
    log_line(1, {"type": "api_call", "timestamp": "2024-02-30 00:00:00"}),
    log_line(2, REQUEST),
    log_line(4, "[]"),
]


def test_log_ingestion_deduplicates_lines_and_nulls_invalid_fields(answer):
    actual = answer(
        Q.ingest_call_log,
        "line_no",
        "logged_at",
        "duration_ms",
        "status_code",
        log_lines=LINES,
    )
    assert actual == [
        (1, None, None, None),
        (2, at(1, 5 / 60), 12, 200),
        (7, at(1, 299 / 3600), None, None),
    ]


def test_log_stream_summary_includes_late_lines_and_excludes_duplicates(answer):
    summary = answer(S.stream_log_append, log_lines=LINES)
    assert summary == [("h", 3, 1, 7, 3, at(1, 5 / 60)), ("other", 0, 1, 1, 0, None)]


def test_api_error_rate_counts_each_request_in_three_sliding_windows(answer):
    assert answer(S.stream_api_error_rate, log_lines=LINES) == [
        (at(1, -10 / 60), 1, 1, 100.0),
        (at(1, -5 / 60), 2, 1, 50.0),
        (at(1), 2, 1, 50.0),
        (at(1, 5 / 60), 1, 0, 0.0),
    ]


# Snapshots in arrival order, two per micro-batch. Run "a" fails, succeeds a day later, then gets a stale snapshot.
POLLS = [
    run(
        run_id,
        status,
        last_updated=last_updated,
        poll_id=poll_id,
        received_at=at(3),
        duration_ms=poll_id,
    )
    for poll_id, (run_id, status, last_updated) in enumerate(
        [
            ("a", "Failed", at(1)),
            ("b", "Queued", at(2, 22.5)),
            ("a", "Succeeded", at(2, 22)),
            ("c", "InProgress", at(2, 23)),
            ("a", "InProgress", at(1)),
            ("d", "Queued", None),
        ]
    )
]


def test_late_snapshot_does_not_overwrite_newer_state(answer):
    states = answer(
        S.stream_run_state, "run_id", "poll_id", "is_active", run_snapshots=POLLS
    )
    assert states == [("a", 2, False), ("b", 1, True), ("c", 3, True), ("d", 5, True)]


def test_hourly_metrics_retract_updated_run_from_previous_window(answer):
    assert answer(S.stream_hourly_metrics, run_snapshots=POLLS) == [
        (at(2, 22), 2, 1, 0, 1.5, 50.0),
        (at(2, 23), 1, 0, 0, 3.0, 0.0),
    ]


def test_run_is_stalled_after_more_than_one_hour_without_update(answer):
    assert answer(S.stream_stalled_runs, run_snapshots=POLLS) == [
        ("b", "load", "Queued", at(2, 22.5))
    ]


def test_failure_is_reported_even_if_run_later_succeeds(answer):
    assert answer(S.stream_failure_alerts, run_snapshots=POLLS) == [
        ("a", 0, "load", at(1), None)
    ]
    failed_attempt = attempt(
        "1", status="Failed", pipeline_run_id="a", error='{"errorCode": "E"}'
    )
    attempts = [
        attempt("2", status="Failed", pipeline_run_id="b"),
        failed_attempt,
        failed_attempt,
    ]
    actual = answer(
        S.stream_failed_run_activities, run_snapshots=POLLS, activity_runs=attempts
    )
    assert actual == [("1", "a", "load", "step", None, None, "E")]


def test_connection_incident_stays_open_across_gap_of_exactly_30_minutes(answer):
    failures = [
        attempt(
            str(hour),
            status="Failed",
            linked_service_name="lake",
            activity_run_end=at(1, hour),
        )
        for hour in (24.25, 24.76, 23.75)
    ]
    assert answer(S.stream_connection_incidents, activity_runs=failures) == [
        ("lake", at(1, 23.75), at(1, 24.25), 2, 1),
        ("lake", at(1, 24.76), at(1, 24.76), 1, 1),
    ]


def test_catalog_stream_ignores_stale_out_of_order_changes(answer):
    changes = [
        change(3, "datasets", "a", None),
        change(4, "datasets", "b"),
        change(1, "datasets", "a"),
    ]
    changes.append(change(2, "datasets", "b", None))
    existing = [artifact("datasets", name) for name in "ac"]
    actual = answer(
        S.stream_catalog_sync,
        "name",
        "change_seq",
        artifacts=existing,
        artifact_changes=changes,
    )
    assert actual == [("b", 4), ("c", None)]


def test_status_counts_use_only_latest_status_per_run(answer):
    statuses = [
        ("a", "Queued"),
        ("b", "Failed"),
        ("a", "Failed"),
        ("b", "InProgress"),
        ("c", "odd"),
        ("a", "Failed"),
    ]
    snapshots = [
        run(*snapshot, poll_id=poll_id) for poll_id, snapshot in enumerate(statuses)
    ]
    assert answer(S.stream_status_counts, run_snapshots=snapshots) == [
        ("load", "Failed", 2),
        ("load", "odd", 1),
    ]
