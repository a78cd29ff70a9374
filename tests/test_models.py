"""Tests that the models outperform their baselines on held-out days and avoid temporal data leakage."""

import math

import pytest
from pyspark.sql import functions as F

from runlens.models import activity_load, failure_types, run_outcomes
from runlens.models.storage import load_model
from runlens.sources.store import Table
from runlens.sources.tables import read_table
from tests.helpers import (
    assert_same_records,
    at,
    attempt,
    query_duckdb,
    make_df,
    records,
    rows,
    run,
)

SPLIT_TIME = at(24)
RUN_MODELS = [
    (run_outcomes.train_failure_model, run_outcomes.score_failure),
    (run_outcomes.train_duration_model, run_outcomes.score_duration),
]


def test_failure_model_ranks_runs_better_than_baseline(spark, data_root, tmp_path):
    result = run_outcomes.train_failure_model(
        read_table(spark, data_root / "sf0.1", "run_history"), tmp_path, SPLIT_TIME
    )
    assert result.evaluation.model > result.evaluation.baseline > 0.5
    assert rows(Table(spark, tmp_path / "evaluation").read()) == [result.evaluation]


def test_duration_model_has_lower_error_than_baseline(spark, data_root, tmp_path):
    result = run_outcomes.train_duration_model(
        read_table(spark, data_root / "sf0.1", "run_history"), tmp_path, SPLIT_TIME
    )
    assert result.evaluation.model < 0.9 * result.evaluation.baseline


def test_failure_type_error_rate_is_below_half_of_baseline(spark, data_root, tmp_path):
    attempts = read_table(spark, data_root / "sf0.1", "activity_runs")
    evaluation = failure_types.train_failure_type_model(
        attempts, tmp_path, SPLIT_TIME
    ).evaluation
    assert evaluation.model < evaluation.baseline / 2

    unseen = make_df(
        spark, "error_message string", [("Worker 0badcafe used up its memory",)]
    )
    scored = failure_types.score_failure_type(
        load_model(spark, tmp_path / "model"), unseen
    )
    assert rows(scored, "predicted_type") == [("SystemError",)]


def test_forecast_outperforms_hourly_mean_baseline(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    result = activity_load.forecast_load(
        read_table(spark, data_dir, "activity_runs"), tmp_path, SPLIT_TIME.date()
    )
    counts = query_duckdb(
        data_dir,
        """SELECT activity_type, date_trunc('hour', activity_run_start) AS hour, count(DISTINCT activity_run_id) AS n
           FROM activity_runs GROUP BY ALL""",
    )
    actual = {(row["activity_type"], row["hour"]): row["n"] for row in counts}
    errors = [
        abs(predicted - actual.get((activity_type, hour), 0))
        for activity_type, hour, predicted in rows(result.predictions)
    ]
    assert result.evaluation.model == pytest.approx(sum(errors) / len(errors))
    assert result.evaluation.model < result.evaluation.baseline


def test_forecast_covers_every_hour_and_ignores_holdout_attempts(spark, tmp_path):
    training = [
        attempt(str(day), activity_run_start=at(day, 6.5)) for day in range(1, 24)
    ]
    holdout = [
        attempt(
            activity_type, activity_type=activity_type, activity_run_start=SPLIT_TIME
        )
        for activity_type in ("Copy", "Wait")
    ]
    result = activity_load.forecast_load(
        make_df(spark, "activity_runs", training * 2 + holdout),
        tmp_path,
        SPLIT_TIME.date(),
    )
    assert rows(result.predictions) == [
        ("Copy", at(24, hour), pytest.approx(float(hour % 24 == 6)))
        for hour in range(168)
    ]


@pytest.mark.parametrize(("train", "score"), RUN_MODELS)
def test_run_models_use_only_features_available_at_run_start(
    spark, messy_dir, tmp_path, train, score
):
    history = read_table(spark, messy_dir, "run_history")
    is_holdout = F.col("run_start") >= SPLIT_TIME
    masked = history.withColumns(
        {
            column: F.when(~is_holdout, F.col(column))
            for column in ("status", "duration_ms", "run_end", "message")
        }
    )
    predictions = train(history, tmp_path / "full", SPLIT_TIME).predictions
    assert predictions.count() == history.filter(is_holdout).count()
    assert all(0 < value < math.inf for _, value in rows(predictions))
    assert_same_records(
        records(train(masked, tmp_path / "blanked", SPLIT_TIME).predictions),
        records(predictions),
    )

    rescored = score(
        load_model(spark, tmp_path / "full" / "model"), masked.filter(is_holdout)
    )
    assert_same_records(
        records(rescored.select(*predictions.columns)), records(predictions)
    )


@pytest.mark.parametrize("train", [train for train, _ in RUN_MODELS])
@pytest.mark.parametrize(
    "statuses",
    [[], ["Succeeded"], ["Failed", "Failed"], ["Succeeded", "Succeeded", "Failed"]],
)
def test_run_models_handle_empty_or_small_training_sets(
    spark, tmp_path, train, statuses
):
    training = [
        run(str(i), status, run_start=at(1), duration_ms=i + 1)
        for i, status in enumerate(statuses)
    ]
    history = make_df(
        spark,
        "run_history",
        [
            *training,
            run("new", "Queued", "unseen", run_start=SPLIT_TIME, parameters="{"),
        ],
    )
    [(_, predicted)] = rows(train(history, tmp_path, SPLIT_TIME).predictions)
    assert 0 < predicted < math.inf


@pytest.mark.parametrize(
    ("label", "expected"), [("", None), ("UserError", "UserError")]
)
def test_failure_type_model_handles_zero_or_one_label(spark, tmp_path, label, expected):
    error = f'{{"message": "disk full", "failureType": "{label}"}}'
    attempts = [
        attempt("past", status="Failed", activity_run_start=at(1), error=error),
        attempt(
            "new",
            status="Failed",
            activity_run_start=SPLIT_TIME,
            error='{"message": "?", "failureType": "Other"}',
        ),
    ]
    result = failure_types.train_failure_type_model(
        make_df(spark, "activity_runs", attempts * 2), tmp_path, SPLIT_TIME
    )
    assert rows(result.predictions) == [("new", expected)]
