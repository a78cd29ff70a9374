"""Strict JSON parsing and typed field accessors, built on Spark's variant type.

Exports contain truncated, mistyped and malformed JSON. ``parse`` accepts exactly RFC 8259, and the accessors return
null for a field of the wrong type instead of coercing it, so ``"7"`` is never read as 7, nor 7 as ``"7"``.
Paths look like ``$.folder.name``; ``$`` is the root value.

The first pass rejects *oversized* documents: those with a 1,000-digit number, a 50,000-character key, or nesting so
deep that Spark's recursive variant functions could overflow the stack. Only these documents are validated as raw
text and reparsed with placeholders for their oversized parts. The second pass is a branch of the same expression,
so no row is read twice or leaves the JVM.
"""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import json_source
from runlens.functions.columns import (
    ColumnOrName,
    with_columns_evaluated_once,
    let,
    coalesce_array,
)
from runlens.functions.times import parse_iso
from runlens.session import configure

_PARSER_OPTIONS = json_source.STRICT_OPTIONS | {"maxNestingDepth": "128"}
# Minimum lengths at which a document or token (in bytes) and a key (in code points) can be oversized.
_MIN_OVERSIZED_LENGTH = 250
_MIN_LONG_KEY_LENGTH = 25_000
# Default number of nesting levels to parse in an oversized document.
_MAX_PARSE_DEPTH = 100

# Raw text that a variant cannot represent exactly is stored as a placeholder: an object with only this key, which is
# random so that input cannot collide with it. `text` restores the raw text.
_PLACEHOLDER_KEY = uuid.uuid4().hex
_PLACEHOLDER_PREFIX = f'{{"{_PLACEHOLDER_KEY}":"'
# A long key is encoded as three members with this prefix: a flag, the original key under its hash, and its value.
_LONG_KEY_MARKER = f"~{_PLACEHOLDER_KEY}"
_LONG_KEY_TEMPLATE = (
    f'"{_LONG_KEY_MARKER}":0,"{_LONG_KEY_MARKER}%1$s":%2$s,"{_LONG_KEY_MARKER}%1$s=":'
)
_LONG_KEY_CLEANUP_PATTERN = (
    rf'"{_LONG_KEY_MARKER}":0,|"{_LONG_KEY_MARKER}\w++":|,"{_LONG_KEY_MARKER}\w++="'
)
# Skips strings and numbers that round-trip unchanged, then captures the next number that would not.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?:\.\d{1,18}+(?<!0))?+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)

# Maps each variant type that the parser can produce to its JSON type.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse(df: DataFrame, **source_columns: str) -> DataFrame:
    """Add one variant column per ``name=text column`` pair; it is null where the text is not exactly one JSON value."""
    configure(df.sparkSession)
    return with_columns_evaluated_once(
        df, **{name: to_variant(source) for name, source in source_columns.items()}
    )


def parse_verbatim(df: DataFrame, **source_columns: str) -> DataFrame:
    """Like ``parse``, but preserve number literals for documents whose fields are reserialized with ``text``.

    A variant would turn ``5.0`` into ``5`` and ``1e400`` into infinity. Such numbers are parsed as placeholders, which
    ``type_of`` reports as objects.
    """
    configure(df.sparkSession)
    return with_columns_evaluated_once(
        df,
        **{
            name: to_variant(source, verbatim=True)
            for name, source in source_columns.items()
        },
    )


@cache
def to_variant(
    column: str, verbatim: bool = False, levels: int = _MAX_PARSE_DEPTH
) -> Column:
    """Build the expression used by ``parse`` and ``parse_verbatim``. Requires a session set up with ``configure``.

    Only the outer ``levels`` of an oversized document are parsed. Deeper objects and arrays are kept as raw text,
    which ``get_unparsed_text`` and ``written`` return.
    """

    def preserve_numbers(source: Column) -> Column:
        return (
            F.regexp_replace(
                source, _LOSSY_NUMBER_PATTERN, f'$1{_PLACEHOLDER_PREFIX}$2"}}'
            )
            if verbatim
            else source
        )

    source = F.col(column)
    is_oversized = (
        F.octet_length(source) >= _MIN_OVERSIZED_LENGTH
    ) & json_source.is_valid(source)
    depth_limited = json_source.replace_at_depth(source, levels, _encode_placeholder)
    second_pass = _parse_single_value(
        json_source.replace_tokens(
            preserve_numbers(depth_limited), _fit_token_to_parser_limits
        )
    )
    return F.coalesce(
        _parse_single_value(preserve_numbers(source)), F.when(is_oversized, second_pass)
    )


def get_unparsed_text(variant: ColumnOrName) -> Column:
    """Return the raw text stored in a placeholder, or null for any other value."""
    return _percent_decode(
        F.try_variant_get(variant, f"$.{_PLACEHOLDER_KEY}", "string")
    )


def value(document: ColumnOrName, path: Column | str) -> Column:
    """Return the field as a variant regardless of its type, or null if it is missing."""
    return F.try_variant_get(document, path, "variant")


def string(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field if it is a string, otherwise null."""
    return _get_scalar(document, path, "STRING")


def integer(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field if it is a 64-bit integer with no fraction or exponent, otherwise null."""
    return _get_scalar(document, path, "BIGINT")


def boolean(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field if it is a boolean, otherwise null."""
    return _get_scalar(document, path, "BOOLEAN")


def timestamp(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field as a timestamp if it is an ISO-8601 string with an offset, otherwise null."""
    return parse_iso(F.try_variant_get(document, path, "string"))


def array(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field as an array of variants, or null if it is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def get_array_elements(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field as an array of variants, or an empty array if it is not an array."""
    return coalesce_array(array(document, path))


def members(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field as a map from key to variant, or null if it is not an object."""
    is_not_placeholder, has_no_long_key = (
        F.isnull(value(document, f"{path}.{key}"))
        for key in (_PLACEHOLDER_KEY, _LONG_KEY_MARKER)
    )
    entries = F.try_variant_get(document, path, "map<string,variant>")
    return F.when(is_not_placeholder & has_no_long_key, entries).when(
        is_not_placeholder, let(entries, _restore_long_keys)
    )


def text(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field as JSON text, or null if it is missing or JSON null."""
    return F.nullif(written(value(document, path)), F.lit("null"))


def object_text(document: ColumnOrName, path: str = "$") -> Column:
    """Return the field as JSON text, or null if it is not an object."""
    return F.regexp_substr(written(value(document, path)), F.lit(r"(?s)\A\{.*"))


def written(values: ColumnOrName) -> Column:
    """Serialize a variant, or a map or array of variants, to compact JSON with sorted keys, resolving placeholders."""

    def decode_segment(segment: Column, index: Column) -> Column:
        encoded, suffix = (
            F.get(F.split(segment, '"}', 2), part_index) for part_index in (0, 1)
        )
        return F.when(index == 0, segment).otherwise(
            F.concat(_percent_decode(encoded), suffix)
        )

    def resolve_placeholders(json_text: Column) -> Column:
        segments = F.split(
            F.regexp_replace(json_text, _LONG_KEY_CLEANUP_PATTERN, ""),
            f"\\{_PLACEHOLDER_PREFIX}",
        )
        return F.when(
            json_text.contains(_PLACEHOLDER_KEY),
            F.array_join(F.transform(segments, decode_segment), ""),
        ).otherwise(json_text)

    return let(F.to_json(values), resolve_placeholders)


def type_of(variant: ColumnOrName) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value."""
    type_by_prefix = F.str_to_map(
        F.lit(
            ",".join(
                f"{name[:4]}:{json_type}" for name, json_type in _JSON_TYPES.items()
            )
        )
    )
    return F.try_element_at(
        type_by_prefix, F.substring(F.schema_of_variant(variant), 1, 4)
    )


def is_blank(variant: Column) -> Column:
    """Check whether a value is missing, JSON null or the empty string. ``0``, ``false`` and ``" "`` are not blank."""
    return F.coalesce(F.try_variant_get(variant, "$", "string"), F.lit("")) == ""


def _parse_single_value(source: Column) -> Column:
    """Parse exactly one JSON value, rejecting the trailing content that Spark's parser would ignore.

    To detect it in a single parse, the text is parsed as ``[text, hash of text]``: the hash is the second element
    only if the text was one complete value.
    """

    def parse_with_sentinel(json_text: Column) -> Column:
        sentinel = F.xxhash64(json_text)
        wrapped = F.concat(F.lit("["), json_text, F.lit(","), sentinel, F.lit("]"))
        return let(
            F.from_json(wrapped, "array<variant>", _PARSER_OPTIONS),
            lambda parsed: F.when(
                F.try_variant_get(F.get(parsed, 1), "$", "bigint") == sentinel,
                F.get(parsed, 0),
            ),
        )

    return let(source, parse_with_sentinel)


def _encode_placeholder(source: Column) -> Column:
    return F.concat(
        F.lit(_PLACEHOLDER_PREFIX),
        F.replace(F.url_encode(source), F.lit("+"), F.lit("%20")),
        F.lit('"}'),
    )


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _fit_token_to_parser_limits(token: Column) -> Column:
    """Encode long keys, and round long numbers to the nearest double like any number beyond variant precision."""
    literal = F.regexp_extract(token, json_source.STRING, 0)
    key = F.get(
        F.from_json(
            F.format_string("[%s]", literal),
            "array<string>",
            json_source.STRICT_OPTIONS,
        ),
        0,
    )
    is_long_key = token.endswith(":") & (F.length(key) >= _MIN_LONG_KEY_LENGTH)
    return (
        F.when(F.octet_length(token) < _MIN_OVERSIZED_LENGTH, token)
        .when(
            token.rlike(r"^[\d-]"),
            F.replace(
                token.cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
            ),
        )
        .when(
            is_long_key, F.format_string(_LONG_KEY_TEMPLATE, F.sha2(key, 256), literal)
        )
        .otherwise(token)
    )


def _restore_long_keys(entries: Column) -> Column:
    def restore_key(key: Column, _: Column) -> Column:
        return F.when(
            key.startswith(_LONG_KEY_MARKER),
            entries[F.btrim(key, F.lit("="))].cast("string"),
        ).otherwise(key)

    data_entries = F.map_filter(
        entries, lambda key, _: ~key.startswith(_LONG_KEY_MARKER) | key.endswith("=")
    )
    return F.transform_keys(data_entries, restore_key)


def _get_scalar(document: ColumnOrName, path: str, sql_type: str) -> Column:
    has_expected_type = F.equal_null(
        F.schema_of_variant(value(document, path)), F.lit(sql_type)
    )
    return F.when(has_expected_type, F.try_variant_get(document, path, sql_type))
