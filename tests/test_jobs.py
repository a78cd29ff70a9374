"""Tests for batch job outputs, idempotency, and recovery after interruption. Invalid inputs are synthetic."""

import json

import pytest

from runlens.jobs import catalog, history, ingest, reports
from runlens.operators import failures, metrics
from runlens.sources import updates
from runlens.sources.locations import open_export
from runlens.sources.store import Table
from runlens.sources.tables import read_tables
from tests.helpers import (
    artifact,
    assert_same_records,
    at,
    attempt,
    corrupt_files,
    make_df,
    make_api_attempt,
    make_api_run,
    log_line,
    page,
    records,
    rows,
    run,
)

RUN_PAGES = [
    page(
        1,
        "pipelineRuns",
        {
            "value": [
                make_api_run("a", durationInMs=1000),
                None,
                make_api_run("b", "InProgress", 29),
            ]
        },
    ),
    page(
        2,
        "pipelineRuns",
        {
            "value": [
                make_api_run("b", "Failed", durationInMs=3000),
                make_api_run("", ""),
            ]
        },
    ),
    page(
        3,
        "pipelineRuns",
        {"value": [make_api_run("old", day=2, pipelineName="other", durationInMs=0)]},
    ),
    page(4, "pipelineRuns", '{"value": [{"runId": "cut off'),
    page(5, "pipelineRuns", {"error": "busy"}),
    page(6, "pipelineRuns", None),
    page(7, "pipelineRuns", {"value": []}),
    page(8, "notebooks", "<html>"),
]


def stored(spark, location):
    return Table(spark, location).read()


def test_ingest_runs_quarantines_with_reasons_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        ingested = ingest.ingest_runs(make_df(spark, "list_pages", RUN_PAGES), tmp_path)
    assert rows(ingested, "run_id", "status", "day") == [
        ("a", "Succeeded", at(30).date()),
        ("b", "Failed", at(30).date()),
        ("old", "Succeeded", at(2).date()),
    ]
    assert rows(
        stored(spark, tmp_path / "quarantine"),
        "page_id",
        "position",
        "scope",
        "problem",
    ) == [
        (1, 1, "record", "missing required fields: runId, pipelineName, status"),
        (2, 1, "record", "missing required fields: runId, status"),
        (4, None, "page", "invalid JSON"),
        (5, None, "page", "no value array"),
        (6, None, "page", "empty body"),
    ]


def test_lookback_window_prunes_run_partitions(spark, tmp_path):
    ingested = ingest.ingest_runs(make_df(spark, "list_pages", RUN_PAGES), tmp_path)
    corrupt_files(tmp_path, "runs/*/day=2024-01-02/*.parquet")
    assert rows(metrics.aggregate_overall(ingested, at(31), days=1), "total_runs") == [
        (2,)
    ]


def test_page_files_load_in_numeric_order(spark, tmp_path):
    (tmp_path / "raw/pipelineRuns").mkdir(parents=True)
    for page_no in (9, 10):
        body = json.dumps(
            {"value": [make_api_run("a", message=f"from {page_no}")]}, indent=2
        )
        (tmp_path / "raw/pipelineRuns" / f"2024-page-{page_no}.json").write_text(body)
    pages = open_export(spark, str(tmp_path / "raw"), "list_pages")
    assert rows(ingest.ingest_runs(pages, tmp_path / "out"), "message") == [
        ("from 10",)
    ]


def test_ingest_attempts_preserves_payloads_and_unknown_fields(spark, tmp_path):
    required = (
        "activityRunId",
        "pipelineRunId",
        "pipelineName",
        "activityName",
        "activityType",
        "status",
    )
    record = dict.fromkeys(required, "x") | {
        "input": "text",
        "output": {"rows": 1},
        "zone": None,
        "Lanes": [1],
    }
    pages = make_df(spark, "list_pages", [page(1, "activityRuns", {"value": [record]})])
    ingested = ingest.ingest_attempts(pages, tmp_path)
    assert rows(ingested, "input", "output", "error", "raw", "extra_keys") == [
        ('"text"', '{"rows":1}', None, '{"Lanes":[1],"zone":null}', "Lanes,zone")
    ]


def test_ingest_log_numbers_parses_and_quarantines_lines(spark, tmp_path):
    entry = json.dumps(
        {
            "timestamp": "2024-01-02 03:00:00",
            "duration": "12ms",
            "parameters": {"a": 1},
            "stack": "s",
        }
    )
    (tmp_path / "raw" / "host 1+a").mkdir(parents=True)
    (tmp_path / "raw" / "host 1+a" / "combined.log").write_text(
        f"{entry}\n\n[1]\n{entry}\n{entry[:9]}\n"
    )
    (tmp_path / "raw" / "host 1+a" / "error.log").write_text(f"{entry}\n")
    lines = open_export(spark, str(tmp_path / "raw"), "log_lines")
    log = ingest.ingest_log(lines.union(lines), tmp_path / "out")
    assert rows(
        log, "host_name", "line_no", "logged_at", "duration_ms", "parameters", "stack"
    ) == [("host 1+a", line_no, at(2, 3), 12, '{"a":1}', "s") for line_no in (1, 4)]
    assert rows(stored(spark, tmp_path / "out/quarantine"), "line_no", "line") == [
        (2, ""),
        (3, "[1]"),
        (5, entry[:9]),
    ]


@pytest.mark.parametrize(
    ("options", "measures"),
    [
        ({}, (2, 1, 1, 2000.0, 50.0)),
        ({"name": ""}, (2, 1, 1, 2000.0, 50.0)),
        ({"name": "other"}, (0, 0, 0, 0.0, 0.0)),
        ({"name": "other", "days": 29}, (1, 1, 0, 0.0, 100.0)),
    ],
)
def test_health_report_counts_invalid_pages_and_records(
    spark, tmp_path, caplog, options, measures
):
    report = reports.health_report(
        make_df(spark, "list_pages", RUN_PAGES), tmp_path, at(31), **options
    )
    assert rows(report) == [(*measures, 3, 2)]
    assert "3 bad pages and 2 bad records" in caplog.text


def test_invalid_payloads_are_counted(spark, tmp_path, caplog):
    errors = [
        {"error_id": error_id, "payload": payload}
        for error_id, payload in enumerate(["null", "{", None])
    ]
    reports.check_payloads(make_df(spark, "call_errors", errors), tmp_path)
    assert "2 payloads are not valid" in caplog.text


def test_tool_call_validation_quarantines_invalid_calls(spark, tmp_path):
    calls = [
        {
            "call_id": 1,
            "tool_name": "create_dataset",
            "arguments": '{"name": " ", "definition": 0}',
        },
        {
            "call_id": 2,
            "tool_name": "create_dataset",
            "arguments": '{"definition": ""}',
        },
    ]
    reports.gate_tool_calls(make_df(spark, "tool_calls", calls), tmp_path)
    assert rows(stored(spark, tmp_path / "valid"), "call_id") == [(1,)]
    assert rows(stored(spark, tmp_path / "quarantine"), "call_id", "problem") == [
        (2, "Missing required parameters: name, definition")
    ]


def test_export_masks_sensitive_payloads(spark, tmp_path):
    # The password is a dummy value.
    payloads = {"input": '{"password": "made-up"}', "output": "{}"}
    definition = {
        "activities": [
            {"name": "step"},
            {"name": "step", "policy": {"secureInput": True}},
        ]
    }
    attempts = make_df(
        spark,
        "activity_runs",
        [attempt("1", **payloads), attempt("2", "undefined", **payloads)],
    )
    artifacts = make_df(spark, "artifacts", [artifact("pipelines", "load", definition)])
    reports.export_masked_attempts(attempts, artifacts, tmp_path)
    exported = spark.read.parquet(*map(str, tmp_path.glob("write=*")))
    assert rows(exported, "input", "output") == [
        ("[hidden]", "[hidden]"),
        ("[hidden]", "{}"),
    ]


def test_in_place_catalog_update_is_idempotent(spark, messy_dir, tmp_path):
    artifacts, changes = read_tables(spark, messy_dir, "artifacts", "artifact_changes")
    first_result = catalog.update_catalog(artifacts, changes, tmp_path)
    assert rows(catalog.update_catalog(first_result, changes, tmp_path)) == rows(
        first_result
    )


def test_incremental_merge_matches_single_batch_merge(spark, messy_dir, tmp_path):
    runs, snapshots = read_tables(spark, messy_dir, "run_history", "run_snapshots")
    expected = history.merge_snapshots(snapshots, tmp_path / "at-once", runs).drop(
        "action"
    )
    for batch_filter in (
        "poll_id > 300",
        "poll_id < 100",
        "poll_id BETWEEN 50 AND 350",
    ):
        history.merge_snapshots(
            snapshots.filter(batch_filter),
            tmp_path / "history",
            runs,
            tmp_path / "daily",
        )
    assert rows(stored(spark, tmp_path / "history"), *expected.columns) == rows(
        expected
    )
    assert_same_records(
        records(stored(spark, tmp_path / "daily")), records(metrics.daily(expected))
    )

    replayed = history.merge_snapshots(
        snapshots, tmp_path / "history", daily_output=tmp_path / "daily"
    )
    assert rows(replayed.select("action").distinct()) == [("kept",)]
    assert Table(spark, tmp_path / "history").version.number == 3


def test_run_changing_day_rewrites_only_old_and_new_partitions(
    spark, tmp_path, monkeypatch
):
    runs = make_df(
        spark,
        "run_history",
        [run("a", last_updated=at(1)), run("b", "Queued", last_updated=at(2))],
    )
    snapshots = make_df(
        spark, "run_snapshots", [run("b", "Failed", last_updated=at(3), poll_id=1)]
    )
    locations = {"output": tmp_path / "history", "daily_output": tmp_path / "daily"}
    history.merge_snapshots(snapshots.limit(0), run_history=runs, **locations)

    original_replace_days = Table.replace_days

    def fail_on_history_write(table, *args):
        if table.folder.location.endswith("history"):
            raise InterruptedError
        return original_replace_days(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_days", fail_on_history_write)
        history.merge_snapshots(snapshots, **locations)
    assert rows(stored(spark, tmp_path / "history"), "status") == [
        ("Queued",),
        ("Succeeded",),
    ]

    history.merge_snapshots(snapshots, **locations)
    for location in locations.values():
        partition_dirs = Table(spark, location).version.folders
        assert [path.split("/")[1] for path in partition_dirs] == [
            "day=2024-01-01",
            "day=2024-01-03",
        ]
        assert partition_dirs[0].startswith("write=0000000001")


@pytest.mark.parametrize("merged_first", [False, True])
def test_incremental_refresh_matches_full_recompute(spark, tmp_path, merged_first):
    runs = make_df(
        spark,
        "run_history",
        [run("a", "Queued", last_updated=at(1)), run("quiet", last_updated=at(9))],
    )
    batches = [[], [("a", 2)], [("a", 3)], [("b", 3)], [("c", 3), ("a", 2)], []]
    expected = [{1: 1}, {2: 1}, {3: 1}, {3: 2}, {3: 3}, {3: 3}]
    for poll_id, (batch, counts) in enumerate(zip(batches, expected, strict=True)):
        snapshots = make_df(
            spark,
            "run_snapshots",
            [
                run(run_id, last_updated=at(day), poll_id=poll_id)
                for run_id, day in batch
            ],
        )
        if merged_first:
            runs = history.merge_snapshots(snapshots, tmp_path / "history", runs)
        daily = history.refresh_daily_metrics(runs, snapshots, tmp_path / "daily")
        assert {
            day.day: total for day, total in rows(daily, "day", "total_runs")
        } == counts | {9: 1}
    version = Table(spark, tmp_path / "daily").version
    assert (version.number, version.folders[0][:16]) == (5, "write=0000000001")


def test_ingest_preserves_json_edge_cases_and_numeric_literals(spark, tmp_path):
    values = [
        "5.0",
        "1e400",
        "1" * 45,
        "2" * 1100,
        "[" * 1001 + "1.50" + "]" * 1001,
        f'{{"{"k" * 60_000}":"%+é"}}',
    ]
    parameters = [f'{{"p":{value}}}' for value in values]
    body = json.dumps(
        {
            "value": [
                make_api_run("plain ID"),
                make_api_run("ID", parameters="PARAMETERS"),
            ]
        }
    )
    pages = [
        page(
            i,
            "pipelineRuns",
            body.replace("ID", str(i)).replace('"PARAMETERS"', parameters_json),
        )
        for i, parameters_json in enumerate(parameters)
    ]
    ingested = dict(
        rows(
            ingest.ingest_runs(make_df(spark, "list_pages", pages), tmp_path),
            "run_id",
            "parameters",
        )
    )
    assert len(ingested) == 2 * len(values)
    assert [ingested[str(i)] for i in range(len(values))] == parameters


@pytest.mark.parametrize(
    ("load", "entity", "record", "field"),
    [
        (ingest.ingest_runs, "pipelineRuns", make_api_run("ID"), "parameters"),
        (ingest.ingest_attempts, "activityRuns", make_api_attempt("ID"), "output"),
        (ingest.ingest_catalog, "datasets", {"name": "ID"}, "properties"),
    ],
)
def test_records_on_same_page_are_parsed_independently(
    spark, tmp_path, load, entity, record, field
):
    def serialize_record(name: str, value: str) -> str:
        return (
            json.dumps(record | {field: "VALUE"})
            .replace("ID", name)
            .replace('"VALUE"', f'{{"p": {value}}}')
        )

    numbers = (
        "1234567890123456.123, 9999999999999999999, 0.123456789012345678, 5.0, 1E+2"
    )
    value = f'[{numbers}, {"[ " * 110}{{"z": 0, "a": "]", "z": 1}}{"]" * 110}]'
    edge_cases = ["0", "[" * 1001 + "]" * 1001, "3" * 1001, f'{{"{"k" * 60_000}": 0}}']
    bodies = [
        f'{{"value": [{{}}], "\\u0076alue": [{serialize_record(f"odd {i}", edge_case)}, 5.0, [ 1 ], {serialize_record(f"plain {i}", value)}]}}'
        for i, edge_case in enumerate(edge_cases)
    ]
    ingested = load(
        make_df(
            spark,
            "list_pages",
            [page(i, entity, body) for i, body in enumerate(bodies)],
        ),
        tmp_path,
    )
    expected_values = [*edge_cases, *[value.replace('"z": 0, ', "")] * len(bodies)]
    assert rows(ingested, field) == sorted(
        (f'{{"p":{expected.replace(" ", "")}}}',) for expected in expected_values
    )
    assert rows(
        stored(spark, tmp_path / "quarantine"), "position", "content"
    ) == sorted([(1, "5.0"), (2, "[1]")] * 4)


def test_incremental_ingest_upserts_attempts_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def ingest_page(page_id, *api_attempts):
        pages = make_df(
            spark,
            "list_pages",
            [page(page_id, "activityRuns", {"value": [*api_attempts, None]})],
        )
        initial = make_df(
            spark,
            "activity_runs",
            [attempt("old", activity_run_start=at(9), input="kept")],
        )
        ingested = ingest.ingest_attempts(pages, tmp_path, initial)
        versions = [
            Table(spark, tmp_path / name).version for name in ("attempts", "quarantine")
        ]
        return (
            rows(ingested, "activity_run_id", "activity_run_start", "input"),
            versions,
        )

    ingest_page(1, make_api_attempt("a", day=1), make_api_attempt("b", day=2))
    second_result = ingest_page(2, make_api_attempt("a", day=2, input=5.0))
    assert second_result[0] == [
        ("a", at(2), "5.0"),
        ("b", at(2), None),
        ("old", at(9), "kept"),
    ]
    assert Table(spark, tmp_path / "attempts").days(written_after=1) == {at(2).date()}
    assert rows(stored(spark, tmp_path / "quarantine"), "page_id", "position") == [
        (1, 2),
        (2, 1),
    ]
    assert (
        ingest_page(1, make_api_attempt("a", day=1), make_api_attempt("b", day=2))
        == second_result
    )


def test_new_attempts_are_appended_without_rewriting_partition(
    spark, tmp_path, for_few_rows
):
    def ingest_page(page_id, *api_attempts):
        pages = make_df(
            spark,
            "list_pages",
            [page(page_id, "activityRuns", {"value": api_attempts})],
        )
        return ingest.ingest_attempts(pages, tmp_path)

    first_result = ingest_page(
        1,
        make_api_attempt("a", day=1),
        make_api_attempt("b", day=2),
        make_api_attempt("c", day=2),
    )
    retained_files = {
        file for file in first_result.inputFiles() if "day=2024-01-01" in file
    }
    second_result = ingest_page(
        2, make_api_attempt("new", day=1), make_api_attempt("b", day=1)
    )
    assert (
        set(first_result.inputFiles()) & set(second_result.inputFiles())
        == retained_files
    )
    assert rows(second_result, "activity_run_id", "page_id") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("new", 2),
    ]


def test_partition_is_compacted_at_write_limit(
    spark, tmp_path, monkeypatch, for_few_rows
):
    monkeypatch.setattr(updates, "_MOST_WRITES_PER_DAY", 2)
    table = Table(spark, tmp_path, "day")
    write_counts = []
    for i in range(4):
        batch = make_df(spark, "id int, version int, day date", [(i, 1, None)])
        updates.upsert_by_day(table, batch, "id", ["version"])
        write_counts.append(table.writes_per_day()[None])
    assert write_counts == [1, 2, 1, 2]
    assert rows(table.read(), "id") == [(0,), (1,), (2,), (3,)]


def test_upsert_handles_null_keys_duplicate_keys_and_empty_batches(
    spark, tmp_path, for_few_rows
):
    def upsert(*batch):
        updates.upsert_by_day(table, make_df(spark, schema, batch), "id", ["version"])
        return rows(table.read())

    schema = "id string, version int, day date"
    day1 = at(1).date()
    day2 = at(2).date()
    initial_rows = [
        (None, 1, day1),
        ("twice", 1, day1),
        ("twice", 9, day2),
        ("undated", 1, None),
    ]
    table = Table(spark, tmp_path, "day").replace(make_df(spark, schema, initial_rows))
    assert (
        upsert() == upsert(("undated", 0, day1)) == initial_rows
        and table.version.number == 1
    )
    result = upsert((None, 2, day2), ("twice", 5, day1), ("undated", 2, day2))
    assert result == [
        (None, 1, day1),
        (None, 2, day2),
        ("twice", 5, day1),
        ("undated", 2, day2),
    ]


def test_pages_and_snapshots_upsert_into_same_run_table(spark, tmp_path):
    def ingest_page(page_id, api_runs):
        pages = make_df(
            spark, "list_pages", [page(page_id, "pipelineRuns", {"value": api_runs})]
        )
        return ingest.ingest_runs(pages, tmp_path)

    ingest_page(1, [make_api_run("a", "Queued", 1), make_api_run("b", day=9)])
    history.merge_snapshots(
        make_df(spark, "run_snapshots", [run("a", last_updated=at(3), poll_id=1)]),
        tmp_path / "runs",
    )
    ingested = ingest_page(
        2, [make_api_run("a", "InProgress", 2), make_api_run("c", day=3)]
    )
    assert rows(ingested, "run_id", "last_updated") == [
        ("a", at(3)),
        ("b", at(9)),
        ("c", at(3)),
    ]


def test_log_deduplication_reads_only_affected_partitions(spark, tmp_path):
    lines = [
        log_line(line_no, {"timestamp": f"2024-01-0{day} 00:00:00"})
        for line_no, day in enumerate((1, 2, 2), 1)
    ]
    ingest.ingest_log(make_df(spark, "log_lines", lines[:2]), tmp_path)
    corrupt_files(tmp_path, "log/*/day=2024-01-01/*.parquet")
    log = ingest.ingest_log(make_df(spark, "log_lines", lines[1:]), tmp_path)
    assert rows(log.filter("day = '2024-01-02'"), "line_no") == [(2,), (3,)]


def test_in_place_catalog_sync_from_page_files_is_idempotent(spark, tmp_path, caplog):
    files = {
        "datasets/page-1.json": {
            "value": [{"name": "a", "properties": {"n": 1}}],
            "nextLink": "to 2",
        },
        "datasets/page-2.json": {"value": [{}]},
        "notebooks/page-1.json": {"value": [], "nextLink": "to 2"},
        "notebooks/page-3.json": {"value": []},
        "pipelines/40/page-41.json": {"value": []},
        "sqlScripts/40/page-40.json": {"value": []},
    }
    for name, body in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(json.dumps(body))
    pages = open_export(spark, str(tmp_path / "raw"), "list_pages")
    kinds = ("datasets", "notebooks", "pipelines", "sqlScripts")
    artifacts = make_df(
        spark, "artifacts", [artifact(kind, "unlisted") for kind in kinds]
    )
    for _ in range(2):
        catalog.sync_catalog(artifacts, pages, tmp_path)
        artifacts = stored(spark, tmp_path / "catalog")
        assert dict(rows(artifacts, "kind", "properties")) == {
            "datasets": '{"n":1}'
        } | dict.fromkeys(kinds[1:3], "{}")
        assert stored(spark, tmp_path / "quarantine").count() == 1
    incomplete = stored(spark, tmp_path / "listings").filter("outcome != 'complete'")
    assert rows(incomplete, "entity", "pages", "stop_link") == [
        ("notebooks", 1, "to 2"),
        ("pipelines", 0, None),
    ]
    assert "2 listings are not whole" in caplog.text


def test_failure_digest_scans_attempts_once(spark, data_root, saved_stages):
    result = failures.digest(
        *read_tables(spark, data_root / "sf0.001", "run_history", "activity_runs"),
        at(31),
    )
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (*saved_stages.inputs, result)
    ]
    assert "".join(plans).count("Relation [activity_run_id") == 1
