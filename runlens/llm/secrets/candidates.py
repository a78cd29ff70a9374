"""Find candidate credentials in text and extract their features for the classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

# Context keywords that indicate a credential, a possibly user-chosen password, or a benign random-looking string.
SECRET_KEYWORDS = (
    "apikey",
    "auth",
    "authorization",
    "bearer",
    "credential",
    "credentials",
    "key",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
PASSWORD_KEYWORDS = ("pass", "passphrase", "passwd", "password", "pwd", "secret")
BENIGN_KEYWORDS = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "guid",
    "hash",
    "id",
    "integrity",
    "md5",
    "order",
    "revision",
    "sha1",
    "sha256",
    "trace",
    "uuid",
    "version",
)
# Key prefixes used by well-known services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Path keywords that identify the file category.
PATH_KINDS = {
    "sample": {
        "demo",
        "doc",
        "docs",
        "example",
        "examples",
        "fixtures",
        "md",
        "readme",
        "sample",
        "test",
        "tests",
    },
    "settings": {
        "conf",
        "config",
        "credentials",
        "env",
        "ini",
        "pem",
        "properties",
        "secrets",
        "settings",
        "yaml",
    },
    "generated": {"dist", "lock", "log", "map", "min", "sum", "svg", "vendor"},
}

CONTEXT_CHARS = 60
_CONTEXT_WORDS = 4
_SHORTEST_WORD, _LONGEST_WORD = 3, 20

_ASSIGNMENT_PATTERN = re.compile("[=:]")
_SECRET_NAME_PATTERN = re.compile(
    rf"(?:{'|'.join(SECRET_KEYWORDS)})[\"']?[ \t]*\Z", re.IGNORECASE
)
# A quoted value ends at its closing quote. An unquoted value ends at whitespace or at the next key-value pair.
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=>]? [ \t]*+ (?: (?P<quote>["'`]) (?P<quoted> (?: \\. | (?!(?P=quote)) . )*+ ) (?P=quote)
                       | ["'`]? (?P<bare> (?: (?! [;,&] ["']? [A-Za-z_]{2,30}+ ["']? [=:] ) \S )++ ) )""",
    re.VERBOSE,
)
_CLOSING_PUNCTUATION = ",;.\"'`"
_TOKEN_TEMPLATE = (
    r"(?<![{0}À-ɏ-])([{0}-]{{16,}}+(?:\.[{0}-]{{16,}}+)*+={{0,2}})(?![À-ɏ])"
)
_URL_OR_TOKEN_PATTERN = re.compile(
    r"://[^\s\"'<>]*+|" + _TOKEN_TEMPLATE.format("A-Za-z0-9_+/")
)
_TOKEN_IN_URL_PATTERN = re.compile(_TOKEN_TEMPLATE.format("A-Za-z0-9_+"))
_KNOWN_SECRET_PATTERNS = (
    re.compile(r"://[^\s/:@]++:([^\s/@]++)@"),
    re.compile(r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)-----END"),
)
_CONTEXT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*")
_WORD_SHAPE_PATTERN = re.compile(
    r"[A-Z]?[a-z]{3,}|(?<![A-Za-z0-9])[A-Z]{2,10}\d{0,4}(?![A-Za-z0-9])"
)


class Finding(NamedTuple):
    """A candidate secret, its surrounding context, and the path of the file or source that contains it."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str = "") -> Iterator[tuple[int, Finding]]:
    """Yield each candidate with its start offset, in order. Overlapping matches are merged into one candidate.

    Candidates are long contiguous tokens, values assigned to a name like "password", passwords in URLs, and the bodies
    of private keys. Assigned values are captured in full, regardless of length. In a URL, a slash ends a token.
    """
    spans = [
        match.span(1)
        for pattern in _KNOWN_SECRET_PATTERNS
        for match in pattern.finditer(text)
    ]
    merged: list[list[int]] = []
    for start, end in sorted(
        [*spans, *_find_token_spans(text), *_find_assigned_value_spans(text)]
    ):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in merged:
        before = text[max(0, start - CONTEXT_CHARS) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, Finding(text[start:end], before, after, path)


def _find_token_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _URL_OR_TOKEN_PATTERN.finditer(text):
        for token in (
            [match] if match[1] else _TOKEN_IN_URL_PATTERN.finditer(text, *match.span())
        ):
            yield token.span(1)


def _find_assigned_value_spans(text: str) -> Iterator[tuple[int, int]]:
    last_end = 0
    for assignment in _ASSIGNMENT_PATTERN.finditer(text):
        offset = assignment.start()
        has_secret_name = offset >= last_end and _SECRET_NAME_PATTERN.search(
            text, max(0, offset - 24), offset
        )
        if has_secret_name and (
            match := _ASSIGNED_VALUE_PATTERN.match(text, offset + 1)
        ):
            last_end = match.end()
            start = match.start(match.lastgroup)
            if content := (
                match["bare"].rstrip(_CLOSING_PUNCTUATION)
                if match["bare"]
                else match["quoted"]
            ):
                yield start, start + len(content)


class FeatureExtractor:
    """Convert findings to numeric feature vectors, using a dictionary of common words."""

    NAMES = (
        "length",
        "entropy",
        "digit_share",
        "upper_share",
        "symbol_share",
        "is_hexadecimal",
        "has_key_prefix",
        "space_share",
        "separator_share",
        "word_shape_share",
        "names_a_secret",
        "class_changes",
        "predictable_steps",
        "unfamiliar_pairs",
        "dictionary_coverage",
        *(f"path_is_{kind}" for kind in PATH_KINDS),
        "secret_cue_before",
        "harmless_cue_before",
        "secret_cue_after",
        "is_assigned",
        "is_url_password",
        "password_cue_before",
        "is_quoted",
        "follows_a_slash",
        "follows_an_equals_sign",
    )

    def __init__(self, dictionary: Iterable[str]):
        self._pairs = set()
        self._word_lengths = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._pairs.update(pairwise(word))
            if _SHORTEST_WORD <= len(word) <= _LONGEST_WORD:
                self._word_lengths.add_word(word)
        self._word_lengths.make_automaton()

    def of(self, finding: Finding) -> list[float]:
        """Return the finding's feature vector, in ``NAMES`` order."""
        path_words = set(_tokenize_context(finding.path))
        words_before = _tokenize_context(finding.before)[::-1]
        words_after = _tokenize_context(finding.after)
        features = (
            *_character_features(finding.value),
            *self._transitions(finding.value),
            self._coverage(finding.value.lower()),
            *(not path_words.isdisjoint(keywords) for keywords in PATH_KINDS.values()),
            _keyword_proximity(words_before, SECRET_KEYWORDS),
            _keyword_proximity(words_before, BENIGN_KEYWORDS),
            _keyword_proximity(words_after, SECRET_KEYWORDS),
            finding.before.rstrip(" \t\"'").endswith(("=", ":", "=>")),
            finding.before.endswith(":") and finding.after.startswith("@"),
            _keyword_proximity(words_before, PASSWORD_KEYWORDS),
            finding.before.endswith(tuple("\"'`"))
            and finding.after.startswith(finding.before[-1]),
            finding.before.endswith("/"),
            finding.before.endswith("="),
        )
        return list(map(float, features))

    def _transitions(self, value: str) -> tuple[float, ...]:
        """Return the fractions of bigrams that change character class, form a run ("aa", "12"), or occur in no word."""
        n_bigrams = max(len(value) - 1, 1)
        char_classes = [
            (character.isdigit(), character.isupper(), character.islower())
            for character in value
        ]
        return (
            sum(left != right for left, right in pairwise(char_classes)) / n_bigrams,
            sum(ord(right) - ord(left) in (0, 1) for left, right in pairwise(value))
            / n_bigrams,
            sum(bigram not in self._pairs for bigram in pairwise(value.lower()))
            / n_bigrams,
        )

    def _coverage(self, value: str) -> float:
        """Return the largest fraction of the value that non-overlapping dictionary words can cover."""
        max_covered = [0]
        for end_index, length in (
            self._word_lengths.iter(value) if self._word_lengths else ()
        ):
            max_covered += max_covered[-1:] * (end_index + 2 - len(max_covered))
            max_covered[-1] = max(max_covered[-1], max_covered[-1 - length] + length)
        return max_covered[-1] / max(len(value), 1)


def _character_features(value: str) -> tuple[float, ...]:
    size = max(len(value), 1)
    return (
        len(value),
        -sum(
            count / size * math.log2(count / size) for count in Counter(value).values()
        ),
        sum(map(str.isdigit, value)) / size,
        sum(map(str.isupper, value)) / size,
        1 - sum(map(str.isalnum, value)) / size,
        not value.lower().strip("0123456789abcdef"),
        value.startswith(KEY_PREFIXES),
        value.count(" ") / size,
        sum(map(value.count, "_-.")) / size,
        sum(map(len, _WORD_SHAPE_PATTERN.findall(value))) / size,
        not set(_tokenize_context(value)).isdisjoint(SECRET_KEYWORDS),
    )


def _tokenize_context(text: str) -> list[str]:
    return [word.lower() for word in _CONTEXT_WORD_PATTERN.findall(text)]


def _keyword_proximity(words_by_distance: list[str], keywords: tuple[str, ...]) -> int:
    """Score the nearest keyword: ``_CONTEXT_WORDS`` if adjacent to the candidate, less if further away, 0 if absent."""
    return next(
        (
            _CONTEXT_WORDS - distance
            for distance, word in enumerate(words_by_distance[:_CONTEXT_WORDS])
            if word in keywords
        ),
        0,
    )
