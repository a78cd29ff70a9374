"""Tests for approximate aggregation accuracy, deep activity DAGs, and error template extraction."""

import json
import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from runlens.operators import activities, activity_graphs, error_templates
from runlens.queries.activities import (
    distinct_runs_per_connection,
    duration_percentiles,
    error_message_templates,
)
from runlens.sources.tables import read_table
from tests.helpers import artifact, at, attempt, query_duckdb, make_df, rows, run


def assert_percentiles_in_bounds(result, attempts) -> None:
    durations = defaultdict(list)
    for _, *group_key, duration in set(
        rows(
            attempts, "activity_run_id", "pipeline_name", "activity_type", "duration_ms"
        )
    ):
        if duration and duration > 0:
            durations[tuple(group_key)].append(duration)
    assert result.count() == len(durations)
    for pipeline_name, activity_type, count, *percentiles, max_duration in rows(result):
        values = sorted(durations[pipeline_name, activity_type])
        assert (count, max_duration) == (len(values), values[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in values[max(min_rank - 1, 0) : max_rank]


def assert_estimates_in_bounds(result, attempts) -> None:
    run_ids = defaultdict(set)
    for service, start, run_id in rows(
        attempts, "linked_service_name", "activity_run_start", "pipeline_run_id"
    ):
        if service and start:
            run_ids[service, start.date()].add(run_id)
    assert rows(result, "linked_service_name", "day") == sorted(run_ids)
    for service, day, daily_estimate, weekly_estimate in rows(result):
        weekly_run_ids = set().union(
            *(
                run_ids.get((service, day - timedelta(days=offset)), ())
                for offset in range(7)
            )
        )
        assert daily_estimate == pytest.approx(
            len(run_ids[service, day]), rel=0.03, abs=1
        )
        assert weekly_estimate == pytest.approx(len(weekly_run_ids), rel=0.03, abs=1)


def test_estimates_are_within_tolerance_on_dirty_data(spark, messy_dir):
    attempts = read_table(spark, messy_dir, "activity_runs")
    assert_percentiles_in_bounds(duration_percentiles(spark, messy_dir), attempts)
    assert_estimates_in_bounds(distinct_runs_per_connection(spark, messy_dir), attempts)


def test_estimates_are_within_tolerance_on_large_groups(spark):
    attempts = spark.range(0, 120_000, numPartitions=8).selectExpr(
        "string(id) AS activity_run_id",
        "string(pmod(hash(id), 50000)) AS pipeline_run_id",
        "'load' AS pipeline_name",
        "'Copy' AS activity_type",
        "'lake' AS linked_service_name",
        "timestamp_seconds(1704067200 + id * 7) AS activity_run_start",
        "pmod(xxhash64(id), 10000000) AS duration_ms",
    )
    assert_percentiles_in_bounds(
        activities.compute_duration_percentiles(attempts), attempts
    )
    assert_estimates_in_bounds(
        activities.estimate_runs_per_linked_service(attempts), attempts
    )


@pytest.mark.parametrize("size", [500, 30_000])
def test_graph_operators_handle_long_dependency_chain(spark, size):
    steps = [
        {"name": f"s{i}", "dependsOn": [{"activity": f"s{i - 1}"}]}
        for i in reversed(range(size))
    ]
    artifacts = make_df(
        spark, "artifacts", [artifact("pipelines", "load", {"activities": steps})]
    )
    skipped = [
        attempt(str(i), f"s{i}", "Skipped", duration_ms=2) for i in range(1, size)
    ]
    attempts = make_df(
        spark, "activity_runs", [attempt("0", "s0", "Failed", duration_ms=2), *skipped]
    )

    levels = activity_graphs.compute_activity_levels(artifacts)
    assert rows(levels, "level", "activity_name") == [(i, f"s{i}") for i in range(size)]
    assert rows(activity_graphs.compute_critical_paths(attempts, artifacts)) == [
        ("r1", "load", 2 * size, 2 * size)
    ]
    causes = activity_graphs.find_skip_causes(attempts, artifacts)
    assert rows(causes, "hops", "cause_activity") == [
        (hops, "s0") for hops in range(1, size)
    ]
    plan = activity_graphs.build_restart_plans(
        make_df(spark, "run_history", [run("r1", "Failed")]), attempts, artifacts
    )
    assert rows(plan.groupBy("action").count()) == [
        ("downstream", size - 1),
        ("restart", 1),
    ]


def test_critical_paths_on_random_dags_with_unexecuted_activities(spark):
    rng = random.Random(5)
    artifacts = []
    attempts = []
    expected = []
    for size in (1, 63, 64, 65, 128, 300):
        name, steps, durations, finish_times = f"w{size:03}", [], [], []
        for i in range(size):
            dependencies = rng.sample(range(i), min(i, rng.randint(0, 3)))
            steps.append(
                {
                    "name": f"s{i}",
                    "dependsOn": [{"activity": f"s{dep}"} for dep in dependencies],
                }
            )
            durations.append(rng.randint(1, 99) if i == 0 or rng.random() < 0.7 else 0)
            finish_times.append(
                durations[i]
                + max((finish_times[dep] for dep in dependencies), default=0)
            )
            if durations[i]:
                attempts.append(
                    attempt(
                        f"{name}-{i}",
                        f"s{i}",
                        pipeline_name=name,
                        duration_ms=durations[i],
                    )
                )
        artifacts.append(
            artifact("pipelines", name, {"activities": rng.sample(steps, size)})
        )
        expected.append(("r1", name, sum(durations), max(finish_times)))
    tables = make_df(spark, "activity_runs", attempts), make_df(
        spark, "artifacts", artifacts
    )
    assert rows(activity_graphs.compute_critical_paths(*tables)) == expected


# These error messages are synthetic.
@pytest.mark.parametrize(
    ("message", "masked"),
    [
        (
            "Session 29734d9a was dropped after 6 restarts.",
            "Session <id> was dropped after <n> restarts.",
        ),
        (
            "Inner run c6770c47-594b-8342-b5ab-1ad13e4f7d77 failed",
            "Inner run <id> failed",
        ),
        ('Value "a b" doesn\'t fit mart.orders_day', "Value <text> doesn't fit <name>"),
        ("Fichier « été 1.csv » illisible", "Fichier <text> illisible"),
        ("GET https://host.example/a?b=1  took 1.5 s", "GET <url> took <n> s"),
        (
            "Broke\n    at f (a.js:1)\n    at g (b.js:2)\nCaused by disk 7",
            "Broke Caused by disk <n>",
        ),
    ],
)
def test_mask_message_replaces_variable_tokens(spark, message, masked):
    assert rows(
        spark.range(1).select(
            error_templates.mask_message(F.lit(message)).alias("masked")
        )
    ) == [(masked,)]


def test_variable_tokens_and_prefixes_map_to_same_template(spark):
    owners = "ann bo cy di ed flo gus hal".split()
    history = [
        run(owner, "Failed", owner, message=f"User {owner} lacks rights", run_end=at(2))
        for owner in owners
    ]
    history += [
        run(word, "Failed", message=f"Disk {word} failed", run_end=at(30))
        for word in ("read", "write")
    ]
    history += [
        run("fine", message="All done"),
        run("outer", "Failed", message="Step failed: Node 9 lost"),
    ]
    failure = attempt(
        "1", status="Failed", error=json.dumps({"message": "Node 4 lost"})
    )
    attempts = make_df(spark, "activity_runs", [failure, failure])
    templates = error_templates.extract_templates(
        make_df(spark, "run_history", history), attempts, at(31)
    )
    assert rows(
        templates, "template", "failed_runs", "failed_attempts", "workflows", "is_new"
    ) == [
        ("Disk read failed", 1, 0, 1, True),
        ("Disk write failed", 1, 0, 1, True),
        ("Node <n> lost", 1, 1, 1, False),
        ("User <*> lacks rights", 8, 0, 8, False),
    ]


def test_templates_account_for_every_failure_message(spark, data_root):
    [message_counts] = query_duckdb(
        data_root / "sf0.1",
        """SELECT count(*) AS total, count(DISTINCT message) AS different
           FROM run_history WHERE message != '' AND status = 'Failed'""",
    )
    template_counts = rows(
        error_message_templates(spark, data_root / "sf0.1"), "failed_runs"
    )
    assert sum(count for (count,) in template_counts) == message_counts["total"]
    assert len(template_counts) < message_counts["different"] / 50
