"""Classify activity failures by type from the error message alone, using bag-of-words naive Bayes.

Messages are masked like error templates first, so the model learns from wording and not from ids or numbers.
"""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import in_time_range
from runlens.models.evaluation import Evaluation, PredictionResult, report
from runlens.models.storage import SavedModel, save_model
from runlens.operators.attempts import failed, once
from runlens.operators.error_templates import mask_message
from runlens.plans.materialize import cached
from runlens.plans.ordered import descending, number_and_count
from runlens.sources.store import publish

WORD_BUCKETS = 2**14


def train_failure_type_model(
    activity_runs: DataFrame, output: str, split: datetime
) -> PredictionResult:
    """Train on the labelled failures started before ``split``, score all later failures, and evaluate the error rate.

    Publishes ``model``, ``predictions`` and ``evaluation``. The baseline always predicts the most frequent type.
    """
    failure_details = once(
        failed(activity_runs), "activity_run_start", "error_message", "failure_type"
    )
    with cached(failure_details.dropna(subset="error_message")) as failures:
        training = failures.filter(
            in_time_range("activity_run_start", before=split)
            & F.isnotnull("failure_type")
        )
        model = _fit(training, f"{output}/model")
        scored = score_failure_type(
            model, failures.filter(in_time_range("activity_run_start", after=split))
        )
        scored = publish(
            scored.select("activity_run_id", "predicted_type", "failure_type"),
            f"{output}/predictions",
        )

    majority_class = model.table.filter("label = 0").select("failure_type").scalar()
    metrics = scored.withColumn("baseline", majority_class).selectExpr(
        "avg(int(predicted_type != failure_type))",
        "avg(int(baseline != failure_type))",
        "count(failure_type)",
    )
    return report(
        scored.drop("failure_type"), Evaluation("error rate", *metrics.first()), output
    )


def score_failure_type(model: SavedModel, failures: DataFrame) -> DataFrame:
    """Add the ``predicted_type`` of each row's ``error_message``; null if no failure was labelled in training."""
    if model.fitted is None:
        return failures.withColumn("predicted_type", F.lit(None).cast("string"))
    label_lookup = model.table.selectExpr(
        "label AS prediction", "failure_type AS predicted_type"
    )
    scored = model.fitted.transform(_with_word_features(failures)).join(
        label_lookup, "prediction", "left"
    )
    return scored.select(*failures.columns, "predicted_type")


def _fit(training: DataFrame, location: str) -> SavedModel:
    """Fit and save the classifier. Its lookup table indexes the failure types from 0, by descending frequency."""
    frequencies = training.groupBy("failure_type").count()
    ranked, num_classes = number_and_count(
        frequencies, [descending("count"), "failure_type"]
    )
    labels = ranked.selectExpr("double(row_no - 1) AS label", "failure_type")
    fitted = (
        NaiveBayes(smoothing=0.1).fit(
            _with_word_features(training).join(labels, "failure_type")
        )
        if num_classes
        else None
    )
    return save_model(training.sparkSession, location, fitted, lambda _: labels)


def _with_word_features(failures: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(mask_message(F.col("error_message"))), F.lit(r"[\p{L}\p{N}<>]+"), 0
    )
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    return hasher.transform(failures.withColumn("words", words))
