"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

Every rule is a Spark expression over one document, so the operator is a single pass without a shuffle.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName, let
from runlens.llm.frames import with_struct_fields
from runlens.llm.text import WORD_PATTERN, array_sum, coalesce_text, ngram_hashes, words

# Symbols that are rare in prose, sentence-ending punctuation, and separators between menu items.
SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".!?…。！？؟।"
MENU_SEPARATORS = ("|", "»", "›", ">", "·", "•", "::")

# Link labels, matched against whole lines, and phrases that indicate site boilerplate.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality filter."""

    # Documents: the minimum word count, and the maximum percentage of words covered by repeated n-grams.
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # Punctuation: the maximum symbols per character, and the maximum "!" and "?" per word after the first free_marks.
    max_symbol_share: float = 0.1
    max_marks_per_word: float = 1.0
    free_marks: int = 6
    # Navigation: a menu has at least two separators, with few words between them.
    max_words_per_menu_item: int = 4
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # Boilerplate: lines above this length are exempt from the phrase check.
    max_boilerplate_chars: int = 300
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A document is rejected if the line rules remove more than this fraction of its characters.
    max_lost_share: float = 0.3


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
      an earlier line) and ``n_repeat_words`` (words covered by repeated n-grams) are computed on the original text.
      ``base_failed`` flags text that is too short or too repetitive, regardless of the line rules.
    - ``navigation_lines``, ``boilerplate_lines`` and ``punctuation_lines`` count the removed lines by the first rule
      that each failed, and ``lost_share`` is the fraction of characters removed, excluding newlines.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null text is treated as empty: all
    metrics are 0 and ``kept`` is false. Blank lines are never removed, and text with no failing lines is returned
    unchanged. Input columns with the same names as the added ones are replaced. Text is never truncated, and empty
    input returns an empty result.
    """
    analysis = F.struct(
        _compute_text_metrics(coalesce_text(text), rules).alias("text"),
        _classify_lines(text, rules).alias("lines"),
    )
    return with_struct_fields(
        docs,
        let(
            analysis,
            lambda doc: _evaluate_quality_rules(doc["text"], doc["lines"], rules),
        ),
    )


def line_reject_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``LINE_REJECT_REASONS`` that applies to a line, or null for prose and blank lines."""
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(_is_navigation(line, rules), "navigation")
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(_is_badly_punctuated(line, rules), "punctuation")
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    def is_menu(n_separators: Column) -> Column:
        max_words = (n_separators + 1) * rules.max_words_per_menu_item
        return (n_separators >= 2) & (F.size(words(line)) - n_separators <= max_words)

    n_separators = F.regexp_count(
        line, F.lit(rf" {_build_phrase_pattern(MENU_SEPARATORS)}(?!\S)")
    )
    return let(n_separators, is_menu) | line.rlike(
        rf"(?iU)^\W*+{_build_phrase_pattern(rules.navigation_labels)}\W*+$"
    )


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    phrases = F.lit(
        [phrase.lower() for phrase in rules.boilerplate_phrases if phrase]
    ).cast("array<string>")
    has_phrase = let(
        F.lower(line),
        lambda lower_line: F.exists(
            phrases, lambda phrase: lower_line.contains(phrase)
        ),
    )
    return (F.length(line) <= rules.max_boilerplate_chars) & has_phrase


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    """Check whether complete sentences cover less than half of the line, or it has too many symbols, "!" or "?"."""
    # A full stop inside a word, as in a host name or a number, does not end a sentence.
    sentence_chars = F.length(
        F.regexp_extract(line, rf"(?s)^.*[{SENTENCE_TERMINATORS}](?!\w)", 0)
    )
    n_symbols = _count_characters(line, SYMBOLS)
    excess_marks = _count_characters(line, "!?") - rules.free_marks
    return (
        (~line.endswith(".") & (sentence_chars * 2 < F.length(F.rtrim(line))))
        | (n_symbols > F.greatest(F.length(line) * rules.max_symbol_share, F.lit(2)))
        | let(
            excess_marks,
            lambda excess: (excess > 0)
            & (excess > F.size(words(line)) * rules.max_marks_per_word),
        )
    )


def _classify_lines(text: ColumnOrName, rules: QualityRules) -> Column:
    lines = F.split(coalesce_text(text), "\n")
    return F.transform(
        lines,
        lambda line: F.struct(
            line.alias("line"), line_reject_reason(line, rules).alias("fault")
        ),
    )


def _compute_text_metrics(text: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda all_words: F.struct(
            F.size(all_words).cast("long").alias("n_words"),
            F.length(F.array_join(all_words, "")).cast("long").alias("word_chars"),
            _count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
            let(non_blank_lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            _count_words_in_repeated_ngrams(all_words, rules.repeat_window).alias(
                "n_repeat_words"
            ),
        ),
    )


def _count_words_in_repeated_ngrams(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams, using an O(n log n) sort that is skipped if there are none."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Count each n-gram's words only up to the start of the next one; least() skips the null after the last.
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        starts = let(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    return let(ngram_hashes(all_words, ngram_size), count_repeated_words)


def _evaluate_quality_rules(
    metrics: Column, lines: Column, rules: QualityRules
) -> Column:
    def filter_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(
            lines, lambda classified_line: predicate(classified_line["fault"])
        )["line"]

    def sum_lengths(line_texts: Column) -> Column:
        return F.length(F.array_join(line_texts, ""))

    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    removed_chars = sum_lengths(filter_lines(F.isnotnull))
    lost_share = F.when(
        removed_chars > 0, removed_chars / sum_lengths(lines["line"])
    ).otherwise(0.0)
    return F.struct(
        *(
            metrics[name].alias(name)
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
        ),
        metrics["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        *(
            F.size(filter_lines(F.lit(reason).eqNullSafe))
            .cast("long")
            .alias(f"{reason}_lines")
            for reason in LINE_REJECT_REASONS
        ),
        lost_share.alias("lost_share"),
        F.array_join(filter_lines(F.isnull), "\n").alias("clean_text"),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_characters(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{re.escape(characters)}]"))


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches any of the literal phrases, or never matches if there are none.

    Java tries every alternative at every position, so a lookahead on the first character is used to fail fast.
    """
    first_chars = re.escape("".join(sorted({phrase[:1] for phrase in phrases})))
    return (
        f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, filter(None, phrases)))})"
        if first_chars
        else "(?!)"
    )
