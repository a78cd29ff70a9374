"""Tests for the five run health metrics and workspace-level queries."""

from datetime import timedelta

from runlens.queries import metrics as Q
from runlens.queries import workspace as W
from tests.helpers import artifact, at, attempt, call, change, make_api_run, page, run

JUST_BEFORE_WINDOW = at(24) - timedelta(microseconds=1)
EMPTY_RUN_METRICS = (0, 0, 0, 0.0, 0.0)


def firing(trigger_run_id, trigger_name="t", status="Succeeded", day=10, **columns):
    row = {
        "trigger_run_id": str(trigger_run_id),
        "trigger_name": trigger_name,
        "trigger_type": "TumblingWindowTrigger",
    }
    return row | {"status": status, "trigger_run_timestamp": day and at(day)} | columns


def test_metrics_count_all_statuses_and_exclude_zero_durations_from_average(answer):
    def make_core_run(run_id, status, duration_ms, last_updated):
        return run(
            run_id,
            status,
            "pl_core_ingest",
            duration_ms=duration_ms,
            last_updated=last_updated,
        )

    history = [
        make_core_run("a", "Succeeded", 0, at(24)),
        make_core_run("b", "Failed", 50, at(40)),
        make_core_run("c", "InProgress", -10, at(25)),
        make_core_run("d", "succeeded", None, at(25)),
        make_core_run("old", "Succeeded", 1, JUST_BEFORE_WINDOW),
        make_core_run("untimed", "Succeeded", 1, None),
        run("nameless", pipeline_name="", last_updated=at(25)),
    ]
    assert answer(Q.workflow_metrics, run_history=history) == [(4, 1, 1, 20.0, 25.0)]
    assert answer(Q.workflow_metrics, run_history=history[4:]) == [EMPTY_RUN_METRICS]
    assert answer(Q.metrics_by_workflow, run_history=history) == [
        ("", 1, 1, 0, 0.0, 100.0),
        ("pl_core_ingest", 4, 1, 1, 20.0, 25.0),
    ]


def test_health_report_deduplicates_runs_by_latest_record(answer):
    first_page = [
        make_api_run("a", "Failed", 25, durationInMs=30),
        make_api_run("b", day=24, durationInMs="7"),
    ]
    second_page = [
        make_api_run("a", day=24),
        make_api_run("old", day=23),
        make_api_run("untimed", lastUpdated="soon"),
    ]
    pages = [
        page(1, "pipelineRuns", {"value": first_page}),
        page(2, "pipelineRuns", {"value": second_page}),
    ]
    assert answer(Q.run_health_report, list_pages=pages) == [(2, 1, 1, 30.0, 50.0)]


def test_metrics_apply_workflow_filter_and_lookback_per_call(answer):
    history = [
        run("a", last_updated=at(24)),
        run("b", "Failed", "other", last_updated=at(40), duration_ms=8),
    ]
    arguments = [
        None,
        {"pipelineName": "", "days": "1"},
        {"pipelineName": "load"},
        {"days": 0},
        {"pipelineName": "x"},
    ]
    calls = [
        call(call_id, "get_pipeline_metrics", call_args)
        for call_id, call_args in enumerate(arguments)
    ]
    assert answer(Q.answer_metrics_calls, tool_calls=calls, run_history=history) == [
        (0, 2, 1, 1, 8.0, 50.0),
        (1, 2, 1, 1, 8.0, 50.0),
        (2, 1, 1, 0, 0.0, 100.0),
        (3, 1, 0, 1, 8.0, 0.0),
        (4, *EMPTY_RUN_METRICS),
    ]


def test_rolling_window_spans_seven_calendar_days(answer):
    history = [
        run(str(day), last_updated=at(day, 23.5), duration_ms=day) for day in (1, 7, 8)
    ] + [run("untimed")]
    actual = answer(
        Q.rolling_run_metrics,
        "day",
        "total_runs",
        "average_duration_ms",
        run_history=history,
    )
    assert actual == [
        (at(1).date(), 1, 1.0),
        (at(7).date(), 2, 4.0),
        (at(8).date(), 2, 7.5),
    ]


def test_folder_rollup_aggregates_runs_instead_of_averaging_averages(answer):
    pipelines = [
        artifact("pipelines", name, {"folder": {"name": path}})
        for name, path in (("p", "/a//b/"), ("q", "a"))
    ]
    durations = [("p", 1), ("p", 2), ("q", 6), ("undefined", 7)]
    history = [
        run(str(ms), pipeline_name=name, duration_ms=ms) for name, ms in durations
    ]
    columns = ("path", "total_runs", "average_duration_ms")
    actual = answer(
        Q.folder_health_rollup, *columns, run_history=history, artifacts=pipelines
    )
    assert actual == [("/", 4, 4.0), ("/a", 3, 3.0), ("/a/b", 2, 1.5)]


def test_run_version_is_highest_change_seq_as_of_run_start(answer):
    changes = [
        change(2, "pipelines", "load", changed_at=at(2)),
        change(1, "pipelines", "load", changed_at=at(3)),
        change(3, "pipelines", "load", None, changed_at=at(4)),
    ]
    history = [run(str(day), run_start=at(day)) for day in (1, 2, 3, 4)] + [
        run("unstarted")
    ]
    columns = ("change_seq", "was_deleted", "total_runs")
    actual = answer(
        Q.metrics_by_version, *columns, run_history=history, artifact_changes=changes
    )
    assert actual == [(None, False, 1), (2, False, 2), (3, True, 1)]


def test_daily_refresh_counts_run_only_on_latest_update_date(answer):
    history = [run("a", "Queued", last_updated=at(1)), run("b", last_updated=at(3))]
    snapshots = [
        run("a", "Failed", last_updated=at(3), poll_id=1),
        run("b", "Queued", last_updated=at(2), poll_id=2),
    ]
    actual = answer(
        Q.refresh_daily_metrics,
        run_history=history,
        run_snapshots=[*snapshots, run("untimed", poll_id=3)],
    )
    assert actual == [(at(3).date(), "load", 2, 1, 1, 0.0, 50.0)]


def test_overview_includes_workflows_without_runs_or_definitions(answer):
    history = [
        run("r0", run_start=at(1), run_end=at(2), last_updated=JUST_BEFORE_WINDOW),
        run("r1", "Failed", run_start=at(5), run_end=at(9), last_updated=at(24)),
        run("r2", run_start=at(5), last_updated=at(40)),
        run("r3", "Queued"),
        run("r4", "Cancelling", "Undefined"),
    ]
    failed_attempt = attempt("1", status="Failed")
    attempts = [
        failed_attempt,
        failed_attempt,
        attempt("2"),
        attempt("3", status="Failed", pipeline_run_id="r2"),
    ]
    definitions = [
        artifact("pipelines", "load"),
        artifact("pipelines", "idle"),
        artifact("notebooks", "Undefined"),
    ]
    assert answer(
        Q.workflow_overview,
        artifacts=definitions,
        run_history=history,
        activity_runs=attempts,
    ) == [
        ("Undefined", 1, False, 0, 0.0, 1, None, "r4", "Cancelling", 0),
        ("idle", 2, True, 0, 0.0, 0, None, None, None, 0),
        ("load", 3, True, 2, 50.0, 1, at(2), "r1", "Failed", 1),
    ]


RESOURCES = [
    artifact(
        "sparkPools",
        "a",
        {"provisioningState": "Up", "nodeCount": 3, "autoScale": {"maxNodeCount": "9"}},
    ),
    artifact(
        "sqlPools",
        "a",
        {"status": "Paused", "provisioningState": "Up", "maxSizeBytes": 5},
        sku='{"name": "S"}',
    ),
    artifact(
        "integrationRuntimes",
        "b",
        {"state": "Online", "type": "Managed"},
        location="north",
    ),
    artifact("integrationRuntimes", "c", '{"state": "cut off'),
    artifact("gateways", "d", {"state": "Online"}),
]


def test_workspace_status_preserves_case_and_unknown_states(answer):
    trigger_runs = [
        firing(1, status="Inprogress"),
        firing(1, status="Inprogress"),
        firing(2, status="InProgress"),
    ]
    tables = {
        "run_history": [run("a"), run("b")],
        "trigger_runs": trigger_runs,
        "compute_resources": RESOURCES,
    }
    assert answer(W.workspace_status, **tables) == [
        ("gateways", None, 1),
        ("integrationRuntimes", None, 1),
        ("integrationRuntimes", "Online", 1),
        ("pipelineRuns", "Succeeded", 2),
        ("sparkPools", "Up", 1),
        ("sqlPools", "Paused", 1),
        ("triggerRuns", "InProgress", 1),
        ("triggerRuns", "Inprogress", 1),
    ]


def test_resource_state_field_depends_on_kind(answer):
    assert answer(W.query_resources, compute_resources=RESOURCES) == [
        (
            "integrationRuntimes",
            "b",
            "north",
            "Online",
            "Managed",
            None,
            None,
            None,
            None,
            None,
        ),
        ("integrationRuntimes", "c", None, None, None, None, None, None, None, None),
        ("sparkPools", "a", None, "Up", None, None, 3, None, None, None),
        ("sqlPools", "a", None, "Paused", None, None, None, None, 5, "S"),
    ]


def test_trigger_runs_are_filtered_by_status_name_and_time(answer):
    matching = firing(
        1, status="Inprogress", day=3, triggered_pipelines={"p": "r", "q": None}
    )
    excluded = [
        firing(3),
        firing(4, "tr_core_arrival", "Failed"),
        *(firing(d, "t", "Failed", d) for d in (30, None)),
    ]
    trigger_runs = [matching, matching, firing(2, status="succeeded"), *excluded]
    assert answer(
        W.query_trigger_runs,
        "trigger_run_id",
        "started_count",
        trigger_runs=trigger_runs,
    ) == [("1", 2), ("2", 0)]


def test_trigger_outcomes_count_distinct_pipeline_runs(answer):
    duplicate = firing(1, triggered_pipelines={"p": "a", "q": "b", "r": None})
    trigger_runs = [
        duplicate,
        duplicate,
        firing(2, status="Failed", triggered_pipelines={"p": "a", "q": "lost"}),
        firing(3, "idle"),
    ]
    actual = answer(
        W.trigger_outcomes,
        trigger_runs=trigger_runs,
        run_history=[run("a"), run("b", "Failed")],
    )
    assert actual == [("idle", 1, 0, 0, 0, 0, 0), ("t", 2, 1, 3, 1, 1, 1)]


def test_trigger_audit_only_counts_runs_under_current_definition(answer):
    triggers = [
        artifact("triggers", name, {"runtimeState": "Started"})
        for name in ("quiet", "obeys", "defies", "gone")
    ]
    stopped = {"runtimeState": "Stopped"}
    edits = [("obeys", stopped), ("defies", stopped), ("gone", None)]
    changes = [
        change(change_seq, "triggers", *edit, changed_at=at(10))
        for change_seq, edit in enumerate(edits)
    ]
    run_days = [("obeys", 9), ("defies", 9), ("defies", 10), ("gone", 9), ("gone", 11)]
    trigger_runs = [
        firing(trigger_run_id, name, day=day)
        for trigger_run_id, (name, day) in enumerate(run_days)
    ]
    assert answer(
        W.trigger_state_audit,
        trigger_runs=trigger_runs,
        artifacts=triggers,
        artifact_changes=changes,
    ) == [
        ("defies", "fired_while_off", "Stopped", 1, at(10)),
        ("gone", "undefined", None, 1, at(11)),
        ("quiet", "never_fired", "Started", 0, None),
    ]


def test_adjacent_or_nested_trigger_windows_leave_no_gap(answer):
    def make_window(start_day, end_day, status="Succeeded"):
        bounds = {
            "windowStart": at(start_day).isoformat(),
            "windowEnd": at(end_day).isoformat(),
        }
        return firing(f"{start_day}-{end_day}", status=status, properties=bounds)

    trigger_runs = [
        make_window(1, 5),
        make_window(2, 3),
        make_window(5, 6),
        make_window(6, 7, "Failed"),
        make_window(7, 7),
        make_window(8, 9),
    ]
    assert answer(W.missed_trigger_windows, trigger_runs=trigger_runs) == [
        ("t", at(6), at(8))
    ]


def test_operations_overview_resolves_usage_via_catalog_and_includes_undefined_resources(
    answer,
):
    resources = [
        artifact(kind, "x", {"state": "Online", "status": 1})
        for kind in ("integrationRuntimes", "sqlPools")
    ]
    definitions = [
        artifact("triggers", "t", {"runtimeState": "Started"}),
        artifact("triggers", "t", {"runtimeState": "ignored"}, id="~larger"),
        artifact("linkedServices", "lake", {"connectVia": {"referenceName": "x"}}),
        artifact(
            "linkedServices",
            "lake",
            {"connectVia": {"referenceName": "ignored"}},
            id="~larger",
        ),
        artifact("notebooks", "nb", {"bigDataPool": {"referenceName": "x"}}),
    ]
    references = {"linked_service_name": "lake", "input": '{"notebook": "nb"}'}
    attempts = [
        attempt("1", status="Failed", activity_run_start=at(24), **references)
    ] * 2
    attempts += [
        attempt(
            "2",
            activity_type="Notebook",
            status="Failed",
            activity_run_start=at(23),
            **references,
        )
    ]
    trigger_runs = [
        firing(1, day=40),
        firing(1, day=40),
        firing(2, "undefined", "Failed", day=None),
    ]
    tables = {
        "compute_resources": resources,
        "artifacts": definitions,
        "trigger_runs": trigger_runs,
    }
    assert answer(W.operations_overview, activity_runs=attempts, **tables) == [
        ("integrationRuntimes", "x", True, "Online", 1, 1, at(24)),
        ("sparkPools", "x", False, None, 0, 0, at(23)),
        ("sqlPools", "x", True, None, None, None, None),
        ("triggers", "t", True, "Started", 1, 0, at(40)),
        ("triggers", "undefined", False, None, 0, 0, None),
    ]
