"""Result types and reporting for model evaluation."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.sources.store import publish

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A metric on held-out rows, for the model and for a simple baseline; None where it is undefined."""

    measure: str
    model: float | None
    baseline: float | None
    rows: int


class PredictionResult(NamedTuple):
    """The stored predictions for the held-out period, and their evaluation."""

    predictions: DataFrame
    evaluation: Evaluation


def report(
    predictions: DataFrame, evaluation: Evaluation, output: str
) -> PredictionResult:
    """Log the evaluation and publish it as the one-row table ``<output>/evaluation``."""
    log.info("%s: model %s, baseline %s, on %d held-out rows", *evaluation)
    dtypes = ("string", "double", "double", "bigint")
    cols = [
        F.lit(value).cast(dtype).alias(name)
        for name, value, dtype in zip(evaluation._fields, evaluation, dtypes)
    ]
    publish(
        predictions.sparkSession.range(1, numPartitions=1).select(*cols),
        f"{output}/evaluation",
    )
    return PredictionResult(predictions, evaluation)
