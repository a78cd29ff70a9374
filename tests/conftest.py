"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the exports sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from runlens.plans.materialize import Stages
from runlens.session import CHECKPOINT_DIR, settings
from tests.helpers import CLUSTER_LIKE_CONF, SMALL_DATA_CONF
from tests.messy_workspace import write_messy_workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset, so that no test passes by assuming UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=768m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def for_few_rows(spark):
    with settings(spark, SMALL_DATA_CONF):
        yield


@pytest.fixture
def saved_stages(monkeypatch):
    """Record the ``inputs`` and ``outputs`` of every ``Stages.save`` call made during the test."""
    recorded = SimpleNamespace(inputs=[], outputs=[])
    original_save = Stages.save

    def save_and_record(stages, df):
        recorded.inputs.append(df)
        recorded.outputs.append(original_save(stages, df))
        return recorded.outputs[-1]

    monkeypatch.setattr(Stages, "save", save_and_record)
    return recorded


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    workspace_dir = tmp_path_factory.mktemp("messy")
    write_messy_workspace(workspace_dir, seed=int(os.environ.get("MESSY_SEED", "1")))
    return str(workspace_dir)
