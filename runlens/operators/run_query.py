"""Run query model and parser for service requests: filters, an update time range and a sort order."""

import json
import re
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.times import REQUESTED_TIME_PATTERN, in_time_range
from runlens.plans.ordered import SortKey


class InvalidQuery(ValueError):
    """Raised when a request fails validation. The message gives the reason."""


def _parse_boolean(text: str) -> bool:
    if text not in ("true", "false"):
        raise InvalidQuery(f"not a boolean: {text!r}")
    return text == "true"


def _parse_integer(text: str) -> int:
    if not (re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63):
        raise InvalidQuery(f"not an integer of 64 bits: {text!r}")
    return int(text)


def _parse_timestamp(text: object) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to midnight if it has no time and to UTC if it has no offset."""
    if isinstance(text, str) and re.fullmatch(REQUESTED_TIME_PATTERN, text, re.ASCII):
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    raise InvalidQuery(f"unreadable time: {text!r}")


# Maps each run field supported in requests to its column name and filter value parser.
RUN_FIELDS = {
    "runId": ("run_id", str),
    "runGroupId": ("run_group_id", str),
    "pipelineName": ("pipeline_name", str),
    "status": ("status", str),
    "message": ("message", str),
    "runStart": ("run_start", _parse_timestamp),
    "runEnd": ("run_end", _parse_timestamp),
    "lastUpdated": ("last_updated", _parse_timestamp),
    "durationInMs": ("duration_ms", _parse_integer),
    "isLatest": ("is_latest", _parse_boolean),
}
OPERATORS = ("Equals", "NotEquals", "In", "NotIn")


@dataclass(frozen=True)
class Filter:
    """A predicate on one column. Nulls fail ``Equals`` and ``In``, and pass ``NotEquals`` and ``NotIn``."""

    column: str
    operator: str
    values: Sequence

    def __post_init__(self):
        if self.operator not in OPERATORS:
            raise InvalidQuery(f"unknown operator: {self.operator!r}")
        if self.operator.endswith("Equals") and len(self.values) != 1:
            raise InvalidQuery(
                f"{self.operator} takes exactly one value, not {len(self.values)}"
            )

    def condition(self) -> Column:
        """Return the filter as an expression that supports Parquet predicate pushdown."""
        column = F.col(self.column)
        in_values = column.isin(list(self.values))
        return (
            column.isNull() | ~in_values
            if self.operator.startswith("Not")
            else in_values
        )


@dataclass(frozen=True)
class RunQuery:
    """Filters, time range and sort order for selecting runs. An empty query matches every run."""

    filters: Sequence[Filter] = ()
    updated_after: datetime | None = None
    updated_before: datetime | None = None
    order: Sequence[SortKey] = ()

    def __post_init__(self):
        known_columns = {column for column, _ in RUN_FIELDS.values()}
        for clause in (*self.filters, *self.order):
            if clause.column not in known_columns:
                raise InvalidQuery(f"unknown field: {clause.column!r}")

    @classmethod
    def from_request(
        cls,
        request: dict | str,
        operands: Collection[str] = RUN_FIELDS,
        sort_fields: Collection[str] = RUN_FIELDS,
    ) -> "RunQuery":
        """Parse and validate a request dictionary or JSON string. Keys other than these four are ignored::

        {"lastUpdatedAfter": "2024-01-08T00:00:00Z", "lastUpdatedBefore": "2024-01-29T00:00:00Z",
         "filters": [{"operand": "status", "operator": "In", "values": ["Failed"]}],
         "orderBy": [{"orderBy": "runStart", "order": "DESC"}]}
        """
        if isinstance(request, str):
            request = _parse_json(request)
        if not isinstance(request, dict):
            raise InvalidQuery("the request is not an object")
        after = request.get("lastUpdatedAfter")
        before = request.get("lastUpdatedBefore")
        return cls(
            filters=[
                _parse_filter(entry, operands)
                for entry in _get_entries(request, "filters")
            ],
            updated_after=None if after is None else _parse_timestamp(after),
            updated_before=None if before is None else _parse_timestamp(before),
            order=[
                _parse_sort_key(entry, sort_fields)
                for entry in _get_entries(request, "orderBy")
            ],
        )

    def condition(self) -> Column:
        """Return a predicate matching runs that pass every filter and fall within the time range."""
        condition = in_time_range(
            "last_updated", self.updated_after, self.updated_before
        )
        for run_filter in self.filters:
            condition &= run_filter.condition()
        return condition

    def total_order(self) -> list[SortKey]:
        """Return the requested sort keys, deduplicated by column, with ``run_id`` as the tie-breaker."""
        keys = {}
        for key in (*self.order, SortKey("run_id")):
            keys.setdefault(key.column, key)
        return list(keys.values())


def _parse_json(text: str) -> object:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_int=float, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        raise InvalidQuery("invalid JSON") from None


def _get_entries(request: dict, key: str) -> list[dict]:
    entries = request.get(key)
    if entries is None:
        return []
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise InvalidQuery(f"{key} is not a list of objects")
    return entries


def _resolve_field(name: object, allowed_fields: Collection[str]) -> tuple:
    if not isinstance(name, str) or name not in allowed_fields:
        raise InvalidQuery(f"unknown field: {name!r}")
    return RUN_FIELDS[name]


def _parse_filter(entry: dict, operands: Collection[str]) -> Filter:
    column, parse_value = _resolve_field(entry.get("operand"), operands)
    values = entry.get("values")
    if not isinstance(values, list) or not all(
        isinstance(value, str) for value in values
    ):
        raise InvalidQuery("values is not a list of strings")
    return Filter(
        column, entry.get("operator"), [parse_value(value) for value in values]
    )


def _parse_sort_key(entry: dict, sort_fields: Collection[str]) -> SortKey:
    column, _ = _resolve_field(entry.get("orderBy"), sort_fields)
    direction = entry.get("order")
    if direction not in ("ASC", "DESC"):
        raise InvalidQuery(f"unknown direction: {direction!r}")
    return SortKey(column, descending=direction == "DESC")
