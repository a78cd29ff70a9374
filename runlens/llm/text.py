"""Spark expressions for word tokenisation and shingling. Words are split on ASCII whitespace; null text has none."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName, let

# In Java regexes, \s matches space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def coalesce_text(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(coalesce_text(text), F.lit(WORD_PATTERN), 0)


def count_words(text: ColumnOrName) -> Column:
    """Return the number of words in the text."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ngram_hashes(word_array: Column, ngram_size: int) -> Column:
    """Return a 64-bit hash of each n-gram in order, or an empty array if there are fewer than ``ngram_size`` words.

    Each word is hashed once. Hashes of two adjacent or overlapping n-grams are then combined into the hash of an
    n-gram up to twice as long, so the cost is logarithmic in ``ngram_size``.
    """

    def extend_ngrams(hashes: Column, step: int) -> Column:
        def combine_hashes(ngrams: Column) -> Column:
            return F.transform(
                F.slice(ngrams, step + 1, F.size(ngrams)),
                lambda right, i: F.xxhash64(ngrams[i], right),
            )

        return let(hashes, combine_hashes)

    hashes, length = F.transform(word_array, lambda word: F.xxhash64(word)), 1
    while (step := min(length, ngram_size - length)) > 0:
        hashes, length = extend_ngrams(hashes, step), length + step
    return hashes


def array_sum(numbers: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
