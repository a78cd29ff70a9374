"""Train the random forest with Spark ML, and load it as NumPy arrays for inference inside the scan UDF."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.secrets.candidates import FeatureExtractor, Finding
from runlens.llm.text import coalesce_text
from runlens.plans.materialize import Stages, cached
from runlens.sources.folder import Folder

# Bootstrap samples are drawn per partition, so the partition count is fixed to get the same forest on any cluster.
_TRAINING_PARTITIONS = 6


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Training uses at most ``max_findings`` labelled findings, sampled by a seeded hash."""

    trees: int = 40
    depth: int = 10
    max_findings: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A word dictionary, and the nodes of all trees as parallel arrays. A leaf's child indices point to itself."""

    dictionary: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray

    def probabilities(self, features: Sequence[Sequence[float]]) -> np.ndarray:
        """Score each feature vector as the mean fraction of true secrets in the leaves that it reaches."""
        feature_matrix = np.array(features, dtype=float).reshape(
            -1, len(FeatureExtractor.NAMES)
        )
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(feature_matrix, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.secret_share[nodes].mean(axis=1)


def get_frequent_words(docs: DataFrame, top_n: int = 20_000) -> list[str]:
    """Return the ``top_n`` most frequent words of 3 to 20 letters (a-z), as a dictionary for the corpus's languages."""
    words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), 0)
    counts = (
        docs.select(F.explode(words).alias("word"))
        .filter(F.length("word") <= 20)
        .groupBy("word")
        .count()
    )
    counts = Stages(docs.sparkSession, "words").save(counts)
    # Find the frequency cutoff first; otherwise every task would send its own top N words to the driver.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .take(top_n)
    )
    cumulative_histogram = zip(
        histogram, accumulate(row.words for row in histogram), strict=True
    )
    min_count = next(
        (row["count"] for row, n_words in cumulative_histogram if n_words >= top_n), 0
    )
    return [
        row.word
        for row in counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .take(top_n)
    ]


def train(
    findings: DataFrame,
    dictionary: Sequence[str],
    location: str,
    settings: ForestSettings = ForestSettings(),
) -> SecretModel:
    """Fit a random forest on rows of ``value, before, after, path, is_secret``, and save it in a new folder.

    Unlabelled rows are dropped, and other nulls are treated as empty strings. Both classes must be present.
    """

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = FeatureExtractor(dictionary)
        for batch in batches:
            yield pa.array(
                [extractor.of(Finding(**fields)) for fields in batch.to_pylist()],
                pa.list_(pa.float64()),
            )

    finding = F.struct(*(coalesce_text(name).alias(name) for name in Finding._fields))
    labelled = findings.select(
        finding.alias("finding"), F.col("is_secret").cast("double").alias("label")
    ).dropna()
    sample_hash = F.xxhash64(F.lit(settings.seed), "finding", "label")
    sample = labelled.orderBy(sample_hash).limit(settings.max_findings)
    sample = sample.repartition(_TRAINING_PARTITIONS, sample_hash).sortWithinPartitions(
        sample_hash
    )
    with cached(
        sample.select(
            array_to_vector(extract_features("finding")).alias("features"), "label"
        )
    ) as examples:
        if tuple(examples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError(
                "training needs findings of both kinds: true secrets and false positives"
            )
        classifier = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.depth,
            featureSubsetStrategy="onethird",
            seed=settings.seed,
        )
        forest = classifier.fit(examples)
    folder = Folder(findings.sparkSession, location)
    forest.save(folder.url("forest"))
    folder.create_text("dictionary.txt", "\n".join(dictionary))
    return load(findings.sparkSession, location)


def load(spark: SparkSession, location: str) -> SecretModel:
    """Load a model saved by ``train``. Its size is bounded by the number and depth of the trees."""
    folder = Folder(spark, location)
    nodes = (
        spark.read.parquet(folder.url("forest/data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes.sort(key=lambda node: (node.treeID, node.id))
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    return SecretModel(
        dictionary=tuple(folder.read_text("dictionary.txt").split()),
        roots=np.array([i for i, node in enumerate(nodes) if node.id == 0]),
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=np.array(
            [(node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes]
        ),
        left=np.array(
            [
                node_index.get((node.treeID, node.leftChild), i)
                for i, node in enumerate(nodes)
            ]
        ),
        right=np.array(
            [
                node_index.get((node.treeID, node.rightChild), i)
                for i, node in enumerate(nodes)
            ]
        ),
        secret_share=np.array(
            [node.impurityStats[1] / (sum(node.impurityStats) or 1) for node in nodes]
        ),
    )
