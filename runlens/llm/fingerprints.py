"""Scaled MinHash (FracMinHash) document sketches.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Sampling depends only on the shingle,
so a sketch grows with its text, the sketch of a union is the union of the sketches, and the fraction of a paragraph's
hashes found in a book's sketch estimates how much of the paragraph the book contains. Fixed-size sketches cannot
estimate containment reliably when the two lengths differ widely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import (
    ColumnOrName,
    with_columns_evaluated_once,
    let,
    coalesce_array,
)
from runlens.llm.frames import with_struct_fields
from runlens.llm.text import coalesce_text, ngram_hashes, words

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def sketch(
    text: ColumnOrName,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct word-shingle hashes of the lowercased text that fall below the sampling threshold.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts with no words produce an empty
    sketch. A text with n shingles also produces an empty sketch with probability ``(1 - fraction) ** n``.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_shingles(tokens: Column) -> Column:
        is_short_text = F.size(tokens).between(1, shingle_words - 1)
        return F.when(is_short_text, F.array(F.xxhash64(tokens))).otherwise(
            ngram_hashes(tokens, shingle_words)
        )

    return F.sort_array(
        F.array_distinct(
            downsample_sketch(let(words(F.lower(text)), hash_shingles), fraction)
        )
    )


def fingerprint_documents(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Add or replace the ``sketch`` column. Duplicate rows and null ids are preserved.

    Texts are never truncated, so sketch size grows with text length. Empty input produces an empty result.
    """
    return with_struct_fields(
        docs, F.struct(sketch(text, fraction, shingle_words).alias("sketch"))
    )


def fingerprint(
    text: ColumnOrName,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return a struct of the text's ``sketch`` and SHA-256 ``digest``.

    The digest distinguishes texts even when their sketches are empty. Null text is treated as empty.
    """
    return F.struct(
        sketch(text, fraction, shingle_words).alias("sketch"),
        F.sha2(coalesce_text(text), 256).alias("digest"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return 1 if the digests match, otherwise the estimated Jaccard similarity (0 if both sketches are empty)."""
    jaccard = F.zeroifnull(estimate_jaccard(left["sketch"], right["sketch"]))
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(jaccard)


def evaluate_edit_robustness(versions: DataFrame) -> DataFrame:
    """Measure how robust fingerprints are to edits, given rows of ``doc_id, text, edited_text, next_text``.

    ``next_text`` belongs to another document that the edit may have copied from. Returns the original text's length
    and sketch size, the edited text's digest, both fingerprints serialized as ``sketch:digest``, the original's
    similarity to the other two texts, and two containment estimates.
    """
    text_columns = {"own": "text", "edited": "edited_text", "other": "next_text"}
    fingerprints = F.struct(
        *(fingerprint(column).alias(name) for name, column in text_columns.items())
    )
    original, edited, other = (F.col("prints")[name] for name in text_columns)

    def serialize(fingerprint_col: Column) -> Column:
        return F.concat(
            sketch_to_hex(fingerprint_col["sketch"]),
            F.lit(":"),
            fingerprint_col["digest"],
        )

    return with_columns_evaluated_once(versions, prints=fingerprints).select(
        "doc_id",
        F.length(coalesce_text("text")).cast("long").alias("n_chars"),
        edited["digest"].alias("edited_sha256"),
        serialize(original).alias("fingerprint"),
        serialize(edited).alias("edited_fingerprint"),
        fingerprint_similarity(original, edited).alias("near_edited"),
        fingerprint_similarity(original, other).alias("near_next"),
        F.size(original["sketch"]).cast("long").alias("n_hashes"),
        containment(original["sketch"], edited["sketch"]).alias("contained_in_edited"),
        containment(edited["sketch"], merge(original["sketch"], other["sketch"])).alias(
            "edited_contained_in_both"
        ),
    )


def downsample_sketch(hashes: ColumnOrName, fraction: float) -> Column:
    """Downsample a sketch to a smaller fraction. Sketches are only comparable at the same fraction."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    max_hash = -(2**63) + max(int(fraction * 2**64) - 1, 0)
    return F.filter(hashes, lambda value: value <= max_hash)


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted union of two sketches. A null sketch is treated as empty."""
    return F.sort_array(F.array_union(coalesce_array(left), coalesce_array(right)))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of the query's shingles found in the reference; null if the query sketch is empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(query, reference)), F.array_size(query)
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both sketches are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return let(
        intersection_size,
        lambda overlap: F.try_divide(
            overlap, F.array_size(left) + F.array_size(right) - overlap
        ),
    )


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def merge_sketches_by_group(sketches: DataFrame, group_column: str) -> DataFrame:
    """Merge the sketches in each group, such as a source or a book's chapters, into rows of ``group_key, hash``.

    Returns one row per hash rather than one array per group, because a group may cover much of the corpus. Null keys
    form their own group.
    """
    return sketches.select(
        F.col(group_column).alias("group_key"), F.explode("sketch").alias("hash")
    ).distinct()


def containment_in_groups(
    sketches: DataFrame, group_sketches: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Estimate each document's containment in each group from ``merge_sketches_by_group``.

    Returns ``id_column, group_key, containment``, omitting pairs with no hash in common. A hash matches each group at
    most once, no matter how many of its documents contain that hash. Rows with the same id count as one document.
    """
    hashes = sketches.select(
        F.struct(id_column).alias("document"), F.explode("sketch").alias("hash")
    ).distinct()
    sizes = hashes.groupBy("document").agg(F.count("*").alias("size"))
    overlaps = (
        hashes.join(group_sketches, "hash")
        .groupBy("document", "group_key")
        .agg(F.count("*").alias("shared"))
    )
    return overlaps.join(sizes, "document").selectExpr(
        "document.*", "group_key", "shared / size AS containment"
    )
