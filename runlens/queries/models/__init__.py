"""Predictions for the last week of the month from models trained on the preceding days."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from runlens.models import activity_load, failure_types, run_outcomes
from runlens.queries import CLOCK
from runlens.session import new_scratch_path
from runlens.sources.tables import read_table

_LAST_WEEK = CLOCK - timedelta(days=7)


def predict_run_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's failure probability from features available at its start."""
    runs = read_table(spark, data_dir, "run_history")
    return run_outcomes.train_failure_model(
        runs, new_scratch_path(spark, "failure-model"), _LAST_WEEK
    ).predictions


def predict_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's duration from features available at its start."""
    runs = read_table(spark, data_dir, "run_history")
    return run_outcomes.train_duration_model(
        runs, new_scratch_path(spark, "duration-model"), _LAST_WEEK
    ).predictions


def predict_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each activity failure from its error message."""
    attempts = read_table(spark, data_dir, "activity_runs")
    output_path = new_scratch_path(spark, "type-model")
    return failure_types.train_failure_type_model(
        attempts, output_path, _LAST_WEEK
    ).predictions


def forecast_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hourly number of activity starts per activity type."""
    attempts = read_table(spark, data_dir, "activity_runs")
    return activity_load.forecast_load(
        attempts, new_scratch_path(spark, "load-forecast"), _LAST_WEEK.date()
    ).predictions
