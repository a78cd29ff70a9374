"""SQL tokenizer. It runs as a UDF because Spark's regular expressions cannot match nested block comments."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName

_IDENTIFIER_PATTERN = (
    r'(?:\[(?:[^\]]|\]\])*+\]?|"(?:[^"]|"")*+"?|`[^`]*+`?|(?!\d)[\w#@][\w#@$]*+)'
)
_TOKEN_PATTERN = re.compile(
    r"(?P<skipped>--[^\n]*+|'[^']*+'?|top\s*+\([^()]*+\))|(?P<batch_end>^[ \t]*+go[ \t]*+\r?$)"
    rf"|/\*|{_IDENTIFIER_PATTERN}(?:\s*+\.++\s*+{_IDENTIFIER_PATTERN})*+|\w++|\S",
    re.MULTILINE,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def tokenize_sql(script: ColumnOrName) -> Column:
    """Split a script into lowercase qualified names, words and single symbols, emitting a semicolon for each GO line.

    String literals, comments and ``TOP (n)`` are skipped. The input does not have to be valid SQL.
    """

    @F.arrow_udf("array<string>")
    def tokenize_batch(scripts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_tokens((sql.as_py() or "").lower())) for sql in scripts],
            pa.list_(pa.string()),
        )

    return tokenize_batch(script)


def _iter_tokens(script: str) -> Iterator[str]:
    position = 0
    while match := _TOKEN_PATTERN.search(script, position):
        position = match.end()
        if match[0] == "/*":
            depth = 1
            while depth and (
                delimiter := _COMMENT_DELIMITER_PATTERN.search(script, position)
            ):
                depth = depth + (1 if delimiter[0] == "/*" else -1)
                position = delimiter.end()
            if depth:
                return
        elif not match["skipped"]:
            yield ";" if match["batch_end"] else match[0]
