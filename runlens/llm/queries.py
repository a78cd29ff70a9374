"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs one operator on a whole table.

The data directory holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet`` (page_id, url,
html), ``conversations.parquet`` (conv_id, turn, role, text) and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm import lines, merkle, mixing, packing, quality, tokens, urls, warc
from runlens.llm.frames import repartition_if_single_file
from runlens.llm.jaccard.join import find_connected_components
from runlens.llm.jaccard.shingles import SimilaritySettings
from runlens.llm.secrets.scan import scan_documents
from runlens.llm.secrets.starter import train_starter_model
from runlens.llm.text import count_words, coalesce_text, words
from runlens.session import configure, new_scratch_path
from runlens.sources.folder import Folder
from runlens.sources.tables import table_path

CONTEXT_TOKENS = 4096
CRAWL_DATE = "2024-01-31T00:00:00Z"
VOCABULARY_FILE = "piece_bpe_32k.model"

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = mixing.MixSettings(budget_share=1.5, max_repeats=2)

URL_RULES = (
    urls.UrlRule("allow", "org/"),
    urls.UrlRule("block", "example.org/es/"),
    urls.UrlRule("block", "example.org/en/1"),
    urls.UrlRule("allow", "com/fr/"),
    urls.UrlRule("block", "com/de/"),
)

# DuckDB SQL equivalent of `line_dedup`.
LINE_DEDUP_SQL = r"""
    WITH lines AS (
        SELECT doc_id, place, line,
            translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS parts(line, place)
    ), shared AS (
        SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''))
            AS kept_sha256
    FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
"""


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return configure(spark).read.parquet(table_path(data_dir, table))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    docs = repartition_if_single_file(read_corpus(spark, data_dir, "documents"))
    scanned = scan_documents(docs, train_starter_model(docs))
    n_secrets = F.size("secrets").cast("long").alias("n_secrets")
    return scanned.select(
        "doc_id", "n_candidates", n_secrets, "secrets", "redacted_text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first shard in a mix 1.5 times the size of the corpus."""
    mix = plan_weighted_mix(read_corpus(spark, data_dir, "documents"))
    return mix.selection().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and cleaned text."""
    docs = repartition_if_single_file(read_corpus(spark, data_dir, "documents"))
    return quality.clean_documents(docs.select("doc_id", "text")).drop("text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read each record's metadata back through the index."""
    folder = Folder(spark, new_scratch_path(spark, "archives")).create_temporary()
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"), folder.url("whole"), CRAWL_DATE
    )
    warc.normalise_archives(spark, folder.url("whole"), folder.url("seekable"))
    records = warc.read_records(warc.read_index(spark, folder.url("seekable")))
    refers_to = F.col("refers_to_page").alias("refers_to")
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "record_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A page counts against its host if the quality rules reject its text."""
    pages = read_corpus(spark, data_dir, "pages")
    quality_results = quality.clean_documents(
        repartition_if_single_file(pages)
        .filter("html IS NOT NULL")
        .select("url", _extract_page_text().alias("text"))
    )
    outcomes = quality_results.select("url", (~F.col("kept")).alias("is_bad"))
    return urls.filter_urls(pages.select("page_id", "url"), outcomes, URL_RULES).drop(
        "url"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    docs = repartition_if_single_file(read_corpus(spark, data_dir, "documents"))
    docs_with_size = docs.select(
        "doc_id",
        "text",
        F.octet_length(coalesce_text("text")).cast("long").alias("n_bytes"),
    )
    counts = tokens.count_tokens(
        docs_with_size, tokens.Vocabulary.load(VOCABULARY_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return find_connected_components(
        repartition_if_single_file(read_corpus(spark, data_dir, "documents")),
        SimilaritySettings(shingle_words=3, percent=90),
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into batches of padded word sequences."""
    return pack_word_batches(read_corpus(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents; return line counts and a digest of each remaining text."""
    deduplicated = lines.drop_duplicate_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(coalesce_text("kept_text"), 256).alias("kept_sha256"),
    )


def verify_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``docs`` and verify every row of a copy against it. Proofs are returned as digests."""
    folder = Folder(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "audit")
    ).create_temporary()
    verified = merkle.build_manifest(docs, folder.url("manifest")).verify(copied_docs)
    return verified.withColumn("proof", merkle.proof_digest("proof")).withColumnRenamed(
        "proof", "proof_sha256"
    )


def plan_weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix by word count, using ``MIX_SETTINGS`` and ``SOURCE_WEIGHTS``. The null source sorts last."""
    sizes = mixing.compute_document_sizes(docs, count_words("text"))
    # The unpartitioned window only processes one row per source.
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return mixing.plan_mix(
        sizes,
        sizes.select("source").distinct().withColumn("weight", weight),
        MIX_SETTINGS,
    )


def pack_word_batches(docs: DataFrame) -> DataFrame:
    """Pack documents into batches using words as tokens. The pad token is the empty string, which is never a word."""
    settings = packing.PackingSettings(max_length=CONTEXT_TOKENS)
    return packing.pack_tokens(docs, words("text"), "", settings, are_words=True)


def _extract_page_text() -> Column:
    """Extract the approximate visible text from ``html``, without page boilerplate and with one line per paragraph."""
    boilerplate_pattern = r"(?is)<(head|script|style|nav|footer|h[1-6])\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    content_html = F.regexp_replace(
        F.regexp_replace("html", boilerplate_pattern, ""),
        r"(?i)</?(?:p|br|div|li|tr)\b[^<>]*>",
        "\n",
    )
    return F.regexp_replace(content_html, "<[^<>]*>", "")
