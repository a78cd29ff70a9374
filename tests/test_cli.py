"""Tests for the command-line interface."""

import pytest

from runlens import cli
from runlens.session import configure
from runlens.sources.store import Table
from runlens.sources.tables import table_path
from runlens.streaming.runs import read_run_state
from tests.helpers import (
    artifact,
    at,
    attempt,
    change,
    corrupt_files,
    make_df,
    rows,
    run,
    write_export,
)


@pytest.fixture
def runlens(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: configure(spark))
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out


def test_downstream_job_reads_upstream_output(spark, runlens, data_root, tmp_path):
    runlens(
        "ingest-runs",
        "--list-pages",
        table_path(data_root / "sf0.001", "list_pages"),
        "--output",
        tmp_path,
    )
    request = '{"filters": [{"operand": "status", "operator": "Equals", "values": ["Succeeded"]}]}'
    runlens(
        "find-runs",
        "--run-history",
        tmp_path / "runs",
        "--request",
        request,
        "--output",
        tmp_path / "found",
    )
    succeeded_count = (
        Table(spark, tmp_path / "runs").read().filter("status = 'Succeeded'").count()
    )
    assert Table(spark, tmp_path / "found").read().count() == succeeded_count > 0


def test_clock_defaults_to_current_time(spark, runlens, data_root, tmp_path):
    args = (
        "health-report",
        "--list-pages",
        table_path(data_root / "sf0.001", "list_pages"),
        "--output",
        tmp_path,
    )
    runlens(*args)
    assert Table(spark, tmp_path).read().first().total_runs == 0
    runlens(*args, "--clock", "2024-01-31T00:00:00Z", "--days", 30)
    assert Table(spark, tmp_path).read().first().total_runs > 0


def test_stream_processes_available_data_and_terminates(
    spark, runlens, data_root, tmp_path
):
    snapshots = spark.read.parquet(table_path(data_root / "sf0.001", "run_snapshots"))
    snapshots.write.parquet(str(tmp_path / "in"))
    runlens(
        "stream-run-state",
        "--run-snapshots",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
    )
    assert (
        read_run_state(spark, tmp_path / "out").count()
        == snapshots.select("run_id").distinct().count()
    )


def test_batch_jobs_read_only_current_rows_from_streaming_output(
    spark, runlens, tmp_path
):
    write_export(
        tmp_path, "artifacts", [artifact("datasets", f"{i:03}") for i in range(500)]
    )
    batches = [
        (
            [change(2, "datasets", "000", None)],
            [run(f"{i:03}", "Queued", poll_id=i) for i in range(500)],
        ),
        (
            [change(1, "datasets", "000"), change(3, "datasets", "001")],
            [run("000", poll_id=500)],
        ),
    ]
    for changes, snapshots in batches:
        make_df(spark, "artifact_changes", changes).write.mode("append").parquet(
            f"{tmp_path}/changes"
        )
        make_df(spark, "run_snapshots", snapshots).write.mode("append").parquet(
            f"{tmp_path}/polls"
        )
        args = ("--artifacts", table_path(tmp_path, "artifacts"))
        runlens(
            "stream-catalog-sync",
            *args,
            "--artifact-changes",
            tmp_path / "changes",
            "--output",
            tmp_path / "a",
        )
        runlens(
            "stream-run-state",
            "--run-snapshots",
            tmp_path / "polls",
            "--output",
            tmp_path / "r",
        )
    assert all(
        Table(spark, tmp_path / name).read_stored().count() > 500
        for name in ("a/catalog", "r/run_states")
    )

    runlens(
        "list-artifacts",
        "--artifacts",
        tmp_path / "a/catalog",
        "--kind",
        "datasets",
        "--output",
        tmp_path / "all",
    )
    assert rows(Table(spark, tmp_path / "all").read(), "name") == [
        (f"{i:03}",) for i in range(1, 500)
    ]
    runlens(
        "show-run",
        "--run-history",
        tmp_path / "r/run_states",
        "--run-id",
        "000",
        "--output",
        tmp_path / "one",
    )
    assert rows(Table(spark, tmp_path / "one").read(), "status") == [("Succeeded",)]


def test_list_and_show_commands_accept_scalar_args(spark, runlens, tmp_path, capsys):
    tables = {
        "artifacts": [
            artifact("pipelines", name, {"description": f"all about {name}"})
            for name in "abc"
        ],
        "run_history": [
            run(f"r{i}", pipeline_name="b", run_start=at(i), last_updated=at(i))
            for i in (1, 2, 3)
        ],
        "activity_runs": [
            attempt(str(day), activity_run_start=at(day)) for day in (1, 1, 2)
        ],
    }
    for table, records in tables.items():
        write_export(tmp_path, table, records)
    artifact_args, history_args, attempt_args = (
        (f"--{table.replace('_', '-')}", table_path(tmp_path, table))
        for table in tables
    )

    def run_and_read(command, *args, table=""):
        runlens(command, *args, "--output", tmp_path / command)
        return Table(spark, tmp_path / command / table).read()

    lookback_args = ("--clock", at(3), "--days", 1)
    workflows = run_and_read(
        "list-workflows",
        *artifact_args,
        *history_args,
        *attempt_args,
        *lookback_args,
        "--skip",
        1,
        "--top",
        1,
    )
    assert rows(
        workflows, "pipeline_name", "row_no", "total_runs", "latest_run_id"
    ) == [("b", 2, 2, "r3")]
    health = run_and_read(
        "show-workflow",
        *history_args,
        "--name",
        "b",
        *lookback_args,
        "--limit",
        1,
        table="health",
    )
    assert rows(health) == [(2, 2, 0, 0.0, 100.0)]
    assert rows(
        Table(spark, tmp_path / "show-workflow/latest_runs").read(), "run_id"
    ) == [("r3",)]
    attempts = run_and_read(
        "show-attempts",
        *attempt_args,
        "--run-id",
        "r1",
        "--start",
        at(1),
        "--end",
        at(2),
    )
    assert rows(attempts, "activity_run_id") == [("1",)]
    assert rows(
        run_and_read(
            "list-artifacts", *artifact_args, "--kind", "pipelines", "--skip", 2
        ),
        "name",
    ) == [("c",)]
    runlens("show-artifact", *artifact_args, "--kind", "pipelines", "--name", "a")
    assert '{"description": "all about a"}' in capsys.readouterr().out


def test_operations_and_run_details_commands_accept_scalar_args(
    spark, runlens, tmp_path, capsys, for_few_rows
):
    def make_trigger_run(day, name, status):
        run_fields = {
            "triggered_pipelines": [("load", f"r{day}")],
            "trigger_run_timestamp": at(day),
        }
        return {
            "trigger_run_id": f"f{day}",
            "trigger_name": name,
            "status": status,
        } | run_fields

    tables = {
        "compute_resources": [
            artifact(kind, "main", {"nodeSize": kind})
            for kind in ("sparkPools", "sqlPools")
        ],
        "artifacts": [artifact("triggers", "idle", {"runtimeState": "Stopped"})],
        "trigger_runs": [
            make_trigger_run(1, "hourly", "Failed"),
            make_trigger_run(2, "hourly", "Failed"),
            make_trigger_run(3, "other", "Failed"),
        ],
        "activity_runs": [attempt("1")],
        "run_history": [run(f"r{day}", last_updated=at(day)) for day in (1, 2, 3)],
    }
    for table, records in tables.items():
        write_export(tmp_path, table, records)
    table_args = (
        (f"--{table.replace('_', '-')}", table_path(tmp_path, table))
        for table in tables
    )
    resource_args, artifact_args, trigger_args, attempt_args, history_args = table_args

    def run_and_read(command, *args, table=""):
        runlens(command, *args, "--output", tmp_path / command)
        return Table(spark, tmp_path / command / table).read()

    operations = run_and_read(
        "list-operations",
        *resource_args,
        *artifact_args,
        *trigger_args,
        *attempt_args,
        "--clock",
        at(9),
        "--kind",
        "triggers",
    )
    assert rows(operations, "name", "recent_failures") == [
        ("hourly", 1),
        ("idle", 0),
        ("other", 1),
    ]
    trigger_runs = run_and_read(
        "list-firings",
        *trigger_args,
        "--name",
        "hourly",
        "--status",
        "Failed",
        "--start",
        at(2),
    )
    assert rows(trigger_runs, "trigger_run_id") == [("f2",)]
    runlens("show-resource", *resource_args, "--kind", "sparkPools", "--name", "main")
    assert '{"nodeSize": "sparkPools"}' in capsys.readouterr().out

    store_dir = tmp_path / "store"
    cursor_args = ("--cursor-updated", at(1), "--cursor-run-id", "r1", "--page-size", 1)
    runlens(
        "publish-run-details",
        *history_args,
        *attempt_args,
        *trigger_args,
        "--output",
        store_dir,
    )
    details = run_and_read(
        "show-run-details", "--store", store_dir, "--run-id", "r1", table="details"
    )
    assert rows(details, "trigger_name", "attempts") == [("hourly", 1)]
    assert rows(
        run_and_read("page-run-details", "--store", store_dir, *cursor_args), "run_id"
    ) == [("r2",)]
    corrupt_files(store_dir, "timeline/*/day=2024-01-03/*.parquet")
    assert rows(
        run_and_read(
            "next-page", "--run-history", store_dir / "timeline", *cursor_args
        ),
        "run_id",
    ) == [("r2",)]


@pytest.mark.parametrize(
    ("train", "predict", "table"),
    [
        ("train-failure-model", "predict-failures", "run_history"),
        ("train-duration-model", "predict-durations", "run_history"),
        ("train-failure-type-model", "predict-failure-types", "activity_runs"),
    ],
)
def test_saved_model_reproduces_training_job_predictions(
    spark, runlens, data_root, tmp_path, train, predict, table
):
    source_args = (
        f"--{table.replace('_', '-')}",
        table_path(data_root / "sf0.001", table),
    )
    runlens(
        train, *source_args, "--output", tmp_path, "--split", "2024-01-24T00:00:00Z"
    )
    runlens(
        predict,
        *source_args,
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "scored",
    )
    scored = Table(spark, tmp_path / "scored").read()
    assert (
        set()
        < set(rows(Table(spark, tmp_path / "predictions").read(), *scored.columns))
        < set(rows(scored))
    )


def test_invalid_args_exit_with_error_message(runlens, data_root, capsys):
    with pytest.raises(SystemExit):
        runlens("query", "--name", "nothing", "--data", data_root / "sf0.001")
    assert "unknown query" in capsys.readouterr().err
