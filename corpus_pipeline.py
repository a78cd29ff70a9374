"""Build training batches from raw documents: quality filtering, deduplication, redaction, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import mixing, quality, queries
from runlens.llm.frames import repartition_if_single_file
from runlens.llm.jaccard.join import drop_near_duplicates
from runlens.llm.secrets.scan import scan_documents
from runlens.llm.secrets.starter import train_starter_model
from runlens.llm.text import WORD_PATTERN
from runlens.session import build_session, configure, new_scratch_path
from runlens.sources.folder import Folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or fail the quality rules, and remove failing lines from the rest."""
    return _unwrap_with_text(
        quality.clean_documents(
            _wrap_row_in_struct(repartition_if_single_file(docs))
        ).filter("kept"),
        "clean_text",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Rows with null text, no words or no id never match and are retained. Each id appears at most once in the result.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No rows are dropped, and null or empty text is unchanged."""
    return _unwrap_with_text(
        scan_documents(_wrap_row_in_struct(docs), train_starter_model(docs)),
        "redacted_text",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times with its original id.

    Documents with null text or no words contribute no tokens and are dropped. A null source is its own group.
    """
    configure(spark)
    return mixing.resample_documents(
        docs,
        queries.plan_weighted_mix(docs),
        has_tokens=F.col("text").rlike(WORD_PATTERN),
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per batch of padded word sequences. A repeated document is packed once per occurrence.

    Long texts are split into multiple sequences. Documents with null text or no words are skipped.
    """
    return queries.pack_word_batches(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each result is written as Parquet under its stage's name and read back. ``output`` must be a new folder; if it is
    omitted, results are stored in the session's shared scratch folder until the application ends.
    """
    folder = Folder(spark, output or new_scratch_path(spark, "corpus"))
    folder = folder.create() if output else folder.create_temporary()
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(folder.url(name))
        docs = spark.read.parquet(folder.url(name))
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with columns added by an operator."""
    return docs.select(F.struct("*").alias("row")).select(
        "row", "row.text", "row.source"
    )


def _unwrap_with_text(wrapped_df: DataFrame, text_column: str) -> DataFrame:
    row = (
        F.col("row")
        .withField("text", F.col(text_column))
        .withField("n_chars", F.length(text_column).cast("long"))
    )
    return wrapped_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data, arguments.output)
