"""Save and load models. Each is a fitted Spark ML model plus a lookup table that is joined to the rows it scores."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from runlens.sources.store import Table

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (LinearRegressionModel, LogisticRegressionModel, NaiveBayesModel)
}


class SavedModel(NamedTuple):
    """A fitted model and its lookup table. ``fitted`` is None if the training set was empty."""

    fitted: Model | None
    table: DataFrame


def save_model(
    spark: SparkSession,
    location: str,
    fitted: Model | None,
    make_table: Callable[[Model | None], DataFrame],
) -> SavedModel:
    """Publish a fitted model and its lookup table as one version, and return both reloaded from storage.

    A freshly fitted model references its session through its training summary, so it cannot always be serialized to
    executors. The reloaded copy can, so that is the one passed to ``make_table``.
    """
    table = Table(spark, location)
    metadata = {}
    if fitted is not None:
        metadata = {
            "model_class": type(fitted).__name__,
            "folder": f"fitted-{uuid.uuid4().hex}",
        }
        fitted.save(table.folder.url(metadata["folder"]))
    reloaded = _load_fitted(table, metadata)
    return SavedModel(reloaded, table.replace(make_table(reloaded), **metadata).read())


def load_model(spark: SparkSession, location: str) -> SavedModel:
    """Load the latest model saved at ``location``."""
    table = Table(spark, location)
    return SavedModel(_load_fitted(table, table.version.notes), table.read())


def _load_fitted(table: Table, metadata: dict) -> Model | None:
    return (
        _MODEL_CLASSES[metadata["model_class"]].load(
            table.folder.url(metadata["folder"])
        )
        if metadata
        else None
    )
