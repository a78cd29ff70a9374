"""Declarative schemas that map JSON record keys to typed columns."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import with_columns_evaluated_once

_JSON_TEXT_ACCESSORS = (J.text, J.object_text)


class Field(NamedTuple):
    """An output column, its source key (None for the whole record), and the accessor that determines its type."""

    column: str
    key: str | None
    read: Callable[[str, str], Column] = J.string
    required: bool = False


def has_json_text_fields(fields: Sequence[Field]) -> bool:
    """Return whether any field is stored as JSON text, which requires its numbers to be parsed verbatim."""
    return any(field.read in _JSON_TEXT_ACCESSORS for field in fields)


def with_fields(df: DataFrame, record: str, fields: Sequence[Field]) -> DataFrame:
    """Add the declared fields of a parsed record as columns. Missing or wrongly typed fields become null.

    The record is first cast to a struct of the declared keys, so its keys are scanned once rather than once per field.
    """
    keys = dict.fromkeys(field.key.partition(".")[0] for field in fields if field.key)
    schema = ", ".join(f"{key}: variant" for key in keys)
    struct_df = with_columns_evaluated_once(
        df, _declared=F.try_variant_get(record, "$", f"struct<{schema}>")
    )
    return struct_df.withColumns(
        {field.column: _build_column(field, record) for field in fields}
    ).drop("_declared")


def only(fields: Sequence[Field], *columns: str) -> list[Field]:
    """Select the named fields plus all required fields, so that record validation matches the full schema."""
    return [field for field in fields if field.required or field.column in columns]


@cache
def _build_column(field: Field, record: str) -> Column:
    """Build a field's column expression. Cached to avoid repeating many JVM calls in every micro-batch."""
    if field.key is None:
        return field.read(record, "$")
    key, dot, nested_path = field.key.partition(".")
    return field.read(f"_declared.{key}", f"${dot}{nested_path}")
