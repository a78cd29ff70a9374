"""Validate and split raw JSON text, with no limit on nesting depth or token length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.columns import let

# Options that restrict Spark's parser to RFC 8259 and lift its string length limit.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
STRING = r'"(?:[^"\\]++|\\.)*+"'

_UNLIMITED_OPTIONS = STRICT_OPTIONS | dict.fromkeys(
    ("maxNestingDepth", "maxNumLen"), str(2**31 - 1)
)
_NEXT_KEY_PATTERN = rf'\G((?:[^"]++|{STRING}(?!\s*+:))*+)({STRING})'
_NEXT_BRACKET_PATTERN = rf'\G(?:[^"\[\]{{}}]++|{STRING})*+[\[\]{{}}]?'
_TOKEN_PATTERN = rf'{STRING}(?:\s*+:)?|[\d-][\d.eE+-]*+|[^"\d-]++'
# This character never appears unescaped in valid JSON.
_SPLIT_DELIMITER = "\x01"


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    The text is wrapped in fields that Spark's parser skips, which validates it without recursion or materialization.
    Only a single complete value is valid both inside an array and as an object value. Keys are first rewritten as
    values, because the key length limit is not configurable.
    """
    keys_as_values = F.regexp_replace(text, _NEXT_KEY_PATTERN, '$1"":$2,""')
    wrapped = F.format_string('{"":[%1$s],"":%1$s,"is_whole":true}', keys_as_values)
    return F.isnotnull(text) & F.isnotnull(
        F.from_json(wrapped, "is_whole boolean", _UNLIMITED_OPTIONS)["is_whole"]
    )


def split_at_depth(text: Column, depth: int) -> Column:
    """Split valid JSON so that each odd-indexed part is an object or array nested inside ``depth`` others.

    No running count is needed: a bracket's depth follows from its index among all brackets and its rank among
    brackets of the same kind (opening or closing).
    """

    def is_opening(segment: Column) -> Column:
        return F.right(segment["text"], F.lit(1)).isin("[", "{")

    def delimit_if(condition: Column, segment: Column, replacement: str) -> Column:
        delimited = segment.withField(
            "text", F.regexp_replace(segment["text"], r"[\[\]{}]\z", replacement)
        )
        return F.when(condition, delimited).otherwise(segment)

    def insert_delimiters(segments: Column) -> Column:
        opening = F.filter(segments, is_opening)
        closing = F.filter(segments, lambda segment: ~is_opening(segment))
        return F.concat(
            F.transform(
                opening,
                lambda segment, rank: delimit_if(
                    2 * rank - segment["at"] == depth, segment, f"{_SPLIT_DELIMITER}$0"
                ),
            ),
            F.transform(
                closing,
                lambda segment, rank: delimit_if(
                    segment["at"] - 2 * rank == depth + 1,
                    segment,
                    f"$0{_SPLIT_DELIMITER}",
                ),
            ),
        )

    segments = F.regexp_extract_all(text, F.lit(_NEXT_BRACKET_PATTERN), 0)
    indexed_segments = F.transform(
        segments,
        lambda segment, index: F.struct(index.alias("at"), segment.alias("text")),
    )
    return F.split(
        F.array_join(
            F.sort_array(let(indexed_segments, insert_delimiters))["text"], ""
        ),
        _SPLIT_DELIMITER,
    )


def replace_at_depth(
    text: Column, depth: int, replace_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``replace_fn`` to the raw text of each object or array nested inside ``depth`` others in valid JSON."""
    parts = split_at_depth(text, depth)
    return F.array_join(
        F.transform(
            parts,
            lambda part, index: F.when(index % 2 == 0, part).otherwise(
                replace_fn(part)
            ),
        ),
        "",
    )


def replace_tokens(text: Column, replace_fn: Callable[[Column], Column]) -> Column:
    """Apply ``replace_fn`` to each token of valid JSON: a key and its colon, a string, a number or the text between."""
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), replace_fn),
        "",
    )
