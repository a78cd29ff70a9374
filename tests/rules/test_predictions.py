"""Tests for models that train on records started before 24 January and score those started on or after that date."""

import json

import pytest

from runlens.queries import models as Q
from tests.helpers import at, attempt, run

RUNS_TO_SCORE = [
    run(name, "Queued", name, run_start=at(24), parameters="{")
    for name in ("high", "low", "unseen")
]


def test_always_failing_workflow_has_highest_failure_risk(answer):
    outcomes = (("high", "Failed"), ("low", "Succeeded"))
    train_runs = [
        run(f"{name} {n}", status, name, run_start=at(1, n))
        for name, status in outcomes
        for n in range(60)
    ]
    risks = dict(
        answer(
            Q.predict_run_failure,
            run_history=[*train_runs, *RUNS_TO_SCORE, run("unstarted")],
        )
    )
    assert list(risks) == ["high", "low", "unseen"]
    assert 0 <= risks["low"] < risks["unseen"] < risks["high"] <= 1


def test_duration_model_trains_only_on_successful_runs(answer):
    run_specs = (
        ("high", "Succeeded", 100_000),
        ("low", "Succeeded", 1000),
        ("low", "Failed", 10**9),
    )
    train_runs = [
        run(f"{ms} {n}", status, name, run_start=at(1, n), duration_ms=ms)
        for name, status, ms in run_specs
        for n in range(60)
    ]
    durations = dict(
        answer(Q.predict_run_duration, run_history=train_runs + RUNS_TO_SCORE)
    )
    assert (durations["low"], durations["high"]) == pytest.approx(
        (1000, 100_000), rel=0.3
    )
    assert durations["low"] < durations["unseen"] < durations["high"]


def test_failure_type_is_predicted_from_message_only(answer):
    def make_failure(activity_run_id, day, message, label):
        error = json.dumps({"message": message, "failureType": label})
        return attempt(
            str(activity_run_id),
            status="Failed",
            activity_run_start=at(day),
            error=error,
        )

    labeled_messages = (("bad column name", "User"), ("node went away", "System"))
    train_attempts = [make_failure(n, 23, *labeled_messages[n % 2]) for n in range(40)]
    attempts_to_score = [
        make_failure("a", 24, "bad column name", "System"),
        make_failure("b", 25, "node went away", None),
    ]
    actual = answer(
        Q.predict_failure_type,
        activity_runs=[
            *train_attempts,
            *attempts_to_score,
            make_failure("silent", 25, "", "User"),
        ],
    )
    assert actual == [("a", "User"), ("b", "System")]


def test_forecast_predicts_daily_peak_for_activity_types_seen_in_training(answer):
    train_attempts = [
        attempt(f"{day} {n}", activity_run_start=at(day, 6))
        for day in range(1, 24)
        for n in range(20)
    ]
    unseen_type_attempt = attempt(
        "later", activity_type="Wait", activity_run_start=at(24)
    )
    forecast = answer(
        Q.forecast_activity_load,
        activity_runs=[*train_attempts, *train_attempts, unseen_type_attempt],
    )
    assert [row[:2] for row in forecast] == [
        ("Copy", at(24, hour)) for hour in range(168)
    ]
    assert [row[2] for row in forecast] == pytest.approx(
        [20 * (hour % 24 == 6) for hour in range(168)], abs=3
    )
