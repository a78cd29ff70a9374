"""Predict a run's failure probability and duration at the time it starts.

Both models have two parts. A fixed-size global linear model over hashed run features (parameter values, annotations,
dimensions and start time) captures effects common to all workflows. A table with one offset per workflow captures
the residual; it grows with the catalog, so it is computed by an aggregation and applied by a join.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import coalesce_array
from runlens.functions.times import (
    MICROS_PER_HOUR,
    time_bucket_index,
    utc_day,
    in_time_range,
)
from runlens.models.evaluation import Evaluation, PredictionResult, report
from runlens.models.storage import SavedModel, save_model
from runlens.plans.joins import join_summary
from runlens.plans.materialize import cached
from runlens.sources.store import publish
from runlens.vocabulary import FAILED, SUCCEEDED

FEATURE_BUCKETS = 512
# The ridge (L2) penalty on the summed loss. It shrinks the coefficients of rare features toward zero.
FEATURE_PENALTY = 30
# A workflow's offset is shrunk as if it had this many extra runs that exactly matched the global model's prediction.
FAILURE_PRIOR_RUNS = 10
DURATION_PRIOR_RUNS = 0.1


def train_failure_model(
    run_history: DataFrame, output: str, split: datetime
) -> PredictionResult:
    """Train a failure classifier on the runs started before ``split``, score the later runs, and evaluate ROC AUC.

    Publishes ``model``, ``predictions`` and ``evaluation``. The baseline is each workflow's failure rate.
    """
    status = F.col("status")
    runs = run_history.withColumn(
        "label", F.when(status == FAILED, 1.0).when(status == SUCCEEDED, 0.0)
    )
    scored = _train_and_score(
        runs, output, split, _fit_failure, score_failure, "failure_probability"
    )

    labelled = scored.dropna(subset="label")
    num_rows, num_classes = labelled.agg(
        F.count("*"), F.count_distinct("label")
    ).first()
    aucs = [
        (
            BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled)
            if num_classes == 2
            else None
        )
        for score_col in ("failure_probability", "baseline")
    ]
    return report(
        scored.select("run_id", "failure_probability"),
        Evaluation("area under ROC", *aucs, num_rows),
        output,
    )


def train_duration_model(
    run_history: DataFrame, output: str, split: datetime
) -> PredictionResult:
    """Train a duration model on successful runs started before ``split``, score all later runs, and evaluate the error.

    Publishes ``model``, ``predictions`` and ``evaluation``. The baseline is each workflow's geometric mean.
    """
    runs = run_history.withColumn(
        "label", F.when(F.col("status") == SUCCEEDED, F.ln("duration_ms"))
    )
    scored = _train_and_score(
        runs, output, split, _fit_duration, score_duration, "predicted_ms"
    )

    metrics = scored.selectExpr(
        "avg(abs(ln(predicted_ms) - label))",
        "avg(abs(baseline - label))",
        "count(label)",
    )
    evaluation = Evaluation("mean absolute log error", *metrics.first())
    return report(scored.select("run_id", "predicted_ms"), evaluation, output)


def score_failure(model: SavedModel, runs: DataFrame) -> DataFrame:
    """Add each run's ``failure_probability``. A workflow that was not seen in training has no offset."""
    scored = _predict_global_risk(model.fitted, with_features(runs)).join(
        model.table, "pipeline_name", "left"
    )
    log_odds = _logit(F.col("risk")) + F.zeroifnull("offset")
    return scored.select(
        *runs.columns, (1 / (1 + F.exp(-log_odds))).alias("failure_probability")
    )


def score_duration(model: SavedModel, runs: DataFrame) -> DataFrame:
    """Add each run's ``predicted_ms``. A workflow that was not seen in training has no offset."""
    scored = _predict_global_log_ms(model.fitted, with_features(runs)).join(
        model.table, "pipeline_name", "left"
    )
    return scored.select(
        *runs.columns,
        F.exp(F.col("prediction") + F.zeroifnull("offset")).alias("predicted_ms"),
    )


def with_features(runs: DataFrame) -> DataFrame:
    """Add ``features`` from the data available at run start. Hashing keeps secret values out of the saved model."""

    def extract_key_value_tokens(json_col: str) -> Column:
        def format_token(entry: Column) -> Column:
            return F.concat_ws("=", F.lit(json_col), entry.key, F.to_json(entry.value))

        return coalesce_array(
            F.transform(F.map_entries(J.members(json_col)), format_token)
        )

    hour = F.concat(
        F.lit("hour="),
        F.pmod(time_bucket_index("run_start", MICROS_PER_HOUR), F.lit(24)),
    )
    weekday = F.concat(F.lit("weekday="), F.weekday(utc_day("run_start")))
    annotations = F.transform(
        J.get_array_elements("annotation"), lambda annotation: F.to_json(annotation)
    )
    tokens = F.concat(
        extract_key_value_tokens("parameter"),
        extract_key_value_tokens("dimension"),
        annotations,
        F.array_compact(F.array(hour, weekday)),
    )
    parsed = J.parse(
        runs,
        parameter="parameters",
        dimension="run_dimension",
        annotation="annotations",
    )
    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=FEATURE_BUCKETS,
        binary=True,
    )
    return hasher.transform(parsed.select(*runs.columns, tokens.alias("traits"))).drop(
        "traits"
    )


def _train_and_score(
    runs: DataFrame,
    output: str,
    split: datetime,
    fit_fn: Callable[[DataFrame, int, str], SavedModel],
    score_fn: Callable[[SavedModel, DataFrame], DataFrame],
    prediction_col: str,
) -> DataFrame:
    """Train and publish the model, then publish the held-out predictions with their ``label`` and ``baseline``."""
    training_runs = runs.filter(
        in_time_range("run_start", before=split) & F.isnotnull("label")
    )
    with cached(
        with_features(training_runs).select("pipeline_name", "features", "label")
    ) as training:
        size, mean = training.agg(F.count("*"), F.avg("label")).first()
        model = fit_fn(training, size, f"{output}/model")
        scored = score_fn(model, runs.filter(in_time_range("run_start", after=split)))
        with_baseline = join_summary(
            scored, _workflow_means(training), "pipeline_name", "left"
        ).fillna({"baseline": mean or 0.0})
        return publish(
            with_baseline.select("run_id", prediction_col, "label", "baseline"),
            f"{output}/predictions",
        )


def _fit_failure(training: DataFrame, size: int, location: str) -> SavedModel:
    def compute_offsets(global_model: Model | None) -> DataFrame:
        expected_rate = F.avg("risk")
        smoothed_rate = (F.sum("label") + FAILURE_PRIOR_RUNS * expected_rate) / (
            F.count("*") + FAILURE_PRIOR_RUNS
        )
        offset = _logit(smoothed_rate) - _logit(expected_rate)
        return (
            _predict_global_risk(global_model, training)
            .groupBy("pipeline_name")
            .agg(offset.alias("offset"))
        )

    fitted = None
    if size:
        regression = LogisticRegression(
            regParam=FEATURE_PENALTY / size, standardization=False, maxIter=30, tol=1e-4
        )
        fitted = regression.fit(training)
    return save_model(training.sparkSession, location, fitted, compute_offsets)


def _fit_duration(training: DataFrame, size: int, location: str) -> SavedModel:
    def compute_offsets(global_model: Model | None) -> DataFrame:
        offset = F.sum(F.col("label") - F.col("prediction")) / (
            F.count("*") + DURATION_PRIOR_RUNS
        )
        return (
            _predict_global_log_ms(global_model, training)
            .groupBy("pipeline_name")
            .agg(offset.alias("offset"))
        )

    fitted = None
    if size:
        # Center each workflow's labels on the global mean, or features unique to slow workflows absorb their offset.
        global_mean = training.agg(F.avg("label")).scalar()
        centered = join_summary(
            training, _workflow_means(training), "pipeline_name"
        ).select(
            "features",
            (F.col("label") - F.col("baseline") + global_mean).alias("label"),
        )
        fitted = LinearRegression(
            regParam=FEATURE_PENALTY / size, standardization=False, solver="normal"
        ).fit(centered)
    return save_model(training.sparkSession, location, fitted, compute_offsets)


def _predict_global_risk(global_model: Model | None, runs: DataFrame) -> DataFrame:
    if global_model is None:
        return runs.withColumn("risk", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    return global_model.transform(runs).withColumn(
        "risk", F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    )


def _predict_global_log_ms(global_model: Model | None, runs: DataFrame) -> DataFrame:
    return (
        runs.withColumn("prediction", F.lit(0.0))
        if global_model is None
        else global_model.transform(runs)
    )


def _workflow_means(training: DataFrame) -> DataFrame:
    return training.groupBy("pipeline_name").agg(F.avg("label").alias("baseline"))


def _logit(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))
