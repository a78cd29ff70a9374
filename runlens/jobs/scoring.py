"""Batch scoring with a saved model. Each job writes its predictions to ``output`` and returns the published table."""

from pyspark.sql import DataFrame

from runlens.models.failure_types import score_failure_type
from runlens.models.run_outcomes import score_duration, score_failure
from runlens.models.storage import load_model
from runlens.operators.attempts import failed, once
from runlens.sources.store import publish


def predict_failures(run_history: DataFrame, model: str, output: str) -> DataFrame:
    """Predict the failure probability of each run."""
    scored = score_failure(load_model(run_history.sparkSession, model), run_history)
    return publish(scored.select("run_id", "failure_probability"), output)


def predict_durations(run_history: DataFrame, model: str, output: str) -> DataFrame:
    """Predict the duration of each run."""
    scored = score_duration(load_model(run_history.sparkSession, model), run_history)
    return publish(scored.select("run_id", "predicted_ms"), output)


def predict_failure_types(
    activity_runs: DataFrame, model: str, output: str
) -> DataFrame:
    """Predict the failure type of each failed attempt that has an error message."""
    failures = once(failed(activity_runs), "error_message").dropna(
        subset="error_message"
    )
    scored = score_failure_type(load_model(activity_runs.sparkSession, model), failures)
    return publish(scored.select("activity_run_id", "predicted_type"), output)
