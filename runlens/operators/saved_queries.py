"""Execute any number of saved run queries with a single join.

Each valid request is assigned a *route*: its most selective operand and a time bucket width. Its join keys are the
values it allows for that operand and the time buckets (``cells``) its range overlaps. Each run is replicated once per
route in use, and the remaining filters are applied to the joined pairs. Only a request with neither allowed values
nor a time range is joined to every run.

Bucket widths are powers of two, chosen per request so that its range overlaps at most nine buckets regardless of the
history's length. If the history is partitioned by day, partitions outside every request's range are pruned.

Higher-order functions run once per request. Per-run and per-pair expressions avoid them, so the entire join uses
code generation.
"""

from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import (
    with_columns_evaluated_once,
    floor_divide,
    to_sortable_hex,
    total,
)
from runlens.functions.times import MICROS_PER_DAY, parse_requested_time
from runlens.operators.run_query import OPERATORS, RUN_FIELDS
from runlens.plans.joins import by_size, estimate_join_row_bytes
from runlens.plans.materialize import Stages
from runlens.plans.ordered import SortKey, number_rows

# Fields that a saved query can filter on (most selective first) and sort by.
OPERANDS = ("runId", "runGroupId", "message", "pipelineName", "status")
_TIMESTAMP_FIELDS = ("runStart", "runEnd", "lastUpdated")
SORT_FIELDS = (*OPERANDS, *_TIMESTAMP_FIELDS, "durationInMs")

# These operands are selective enough that the join does not need time bucketing.
_ID_FIELDS = OPERANDS[:2]
# A time bucket spans 2 ** scale microseconds: from 72 minutes upward by factors of eight, or all time.
_FINEST_SCALE, _SCALE_STEP, _ALL_TIME = 32, 3, 63
_JOIN_KEY = ["field", "scale", "value", "cell"]
# Request columns included in every probe row.
_PROBE_COLUMNS = (
    "query_id",
    "allowed",
    "refused",
    "sorting",
    "after",
    "before",
    "field",
    "scale",
)
_IS_SATISFIABLE = (
    "reason IS NULL AND coalesce(after < before, true) AND size(join_values) > 0"
)
# Only unbounded requests match runs with a null update time.
_IS_UNBOUNDED = "after IS NULL AND before IS NULL"
# Inclusive bounds of a request's range in epoch microseconds; null for an open end.
_START = "unix_micros(after)"
_END = "unix_micros(before) - 1"
# Sentinel for an open bound: more days from the epoch than any valid timestamp.
_UNBOUNDED = 2**30


def execute_queries(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Execute ``(query_id, request)`` rows and return ``query_id, run_id, row_no, rejected, reason``.

    A valid request yields one row per matching run, numbered in its sort order; an invalid one yields a single
    rejected row with the reason. Timestamps without an offset are UTC, and JSON null fields are treated as absent.
    """
    validated = _merge_filters_by_operand(validate_requests(requests))
    runs = _prune_day_partitions(runs, validated)
    bound_exprs = (
        f"zeroifnull(unix_micros({agg}(last_updated)))" for agg in ("min", "max")
    )
    n_runs, min_micros, max_micros = runs.selectExpr(
        "count(*)", *bound_exprs
    ).collect()[0]

    stages = Stages(requests.sparkSession, "requests")
    bucketed, (probe_bytes, routes, n_sort_fields) = stages.save_and_observe(
        _with_time_buckets(validated, min_micros, max_micros), _probe_stats()
    )
    hits = (
        _explode_runs_by_route(runs, routes, min_micros)
        .join(by_size(_probes(bucketed), probe_bytes), _JOIN_KEY)
        .filter(_match_condition())
    )

    sortable_hits, order = _with_sort_keys(hits, n_sort_fields)
    results = number_rows(
        sortable_hits, [*order, "run_id"], by=["query_id"], largest_group=n_runs
    )
    rejections = bucketed.filter("reason IS NOT NULL").selectExpr(
        "query_id", "true AS rejected", "reason"
    )
    return results.selectExpr(
        "query_id", "run_id", "row_no", "false AS rejected"
    ).unionByName(rejections, True)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into ``query_id, filters, sorting, after, before``, with a ``reason`` if it is invalid."""
    parsed, reason = _build_validation_columns()
    return with_columns_evaluated_once(
        J.parse(requests, document="request"), parts=parsed
    ).select("query_id", "parts.*", reason)


@cache
def _build_validation_columns() -> tuple[Column, Column]:
    bounds = {"after": "lastUpdatedAfter", "before": "lastUpdatedBefore"}
    parsed = F.struct(
        F.transform(J.get_array_elements("document", "$.filters"), _parse_filter).alias(
            "filters"
        ),
        F.transform(
            J.get_array_elements("document", "$.orderBy"), _parse_sort_entry
        ).alias("sorting"),
        *(
            parse_requested_time(J.string("document", f"$.{key}")).alias(name)
            for name, key in bounds.items()
        ),
    )

    def get_list_error(name: str, key: str) -> Column:
        is_not_list = F.isnotnull(J.text("document", f"$.{key}")) & F.isnull(
            J.array("document", f"$.{key}")
        )
        return F.when(is_not_list, f"{key} is not a list").otherwise(
            F.get(F.array_compact(f"parts.{name}.problem"), 0)
        )

    def get_timestamp_error(name: str, key: str) -> Column:
        return F.when(
            F.isnull(f"parts.{name}"),
            F.concat(F.lit("unreadable time: "), J.text("document", f"$.{key}")),
        )

    reason = F.coalesce(
        F.when(F.isnull("document"), "invalid JSON").when(
            F.isnull(J.members("document")), "not an object"
        ),
        get_list_error("filters", "filters"),
        *(get_timestamp_error(name, key) for name, key in bounds.items()),
        get_list_error("sorting", "orderBy"),
    )
    return parsed, reason.alias("reason")


def _parse_filter(entry: Column) -> Column:
    field = J.string(entry, "$.operand")
    operator = J.string(entry, "$.operator")
    values = F.transform(J.array(entry, "$.values"), lambda value: J.string(value))
    error = F.coalesce(
        _unknown_value_error("field", field, OPERANDS),
        F.when(
            F.isnull(values) | F.exists(values, F.isnull),
            "values is not a list of strings",
        ),
        _unknown_value_error("operator", operator, OPERATORS),
        F.when(
            operator.endswith("Equals") & (F.size(values) != 1),
            F.concat(operator, F.lit(" takes one value")),
        ),
    )
    is_inclusion = ~operator.startswith("Not")
    return F.struct(
        field.alias("field"),
        is_inclusion.alias("wanted"),
        values.alias("values"),
        error.alias("problem"),
    )


def _parse_sort_entry(entry: Column) -> Column:
    field = J.string(entry, "$.orderBy")
    direction = J.string(entry, "$.order")
    error = F.coalesce(
        _unknown_value_error("field", field, SORT_FIELDS),
        _unknown_value_error("direction", direction, ("ASC", "DESC")),
    )
    return F.struct(
        field.alias("field"),
        (direction == "DESC").alias("descending"),
        error.alias("problem"),
    )


def _unknown_value_error(
    label: str, name: Column, valid_values: tuple[str, ...]
) -> Column:
    return F.when(
        F.isnull(name) | ~name.isin(*valid_values),
        F.concat_ws(": ", F.lit(f"unknown {label}"), name),
    )


def _merge_filters_by_operand(requests: DataFrame) -> DataFrame:
    """Merge filters into an allowlist (``allowed``, null if unrestricted) and a denylist (``refused``) per operand.

    The most selective operand with an allowlist moves into ``field`` and ``join_values``; without one, both hold "".
    Field names in ``sorting`` are replaced by their indexes in ``SORT_FIELDS``.
    """
    merged = requests.selectExpr(
        "*",
        f"""transform(array{OPERANDS}, name -> aggregate(
            filter(filters, one -> one.field = name AND one.wanted).values,
            cast(NULL AS array<string>),
            (common, listed) -> array_intersect(coalesce(common, listed), listed)
        )) AS allowed""",
        f"""transform(array{OPERANDS}, name -> flatten(
            filter(filters, one -> one.field = name AND NOT one.wanted).values
        )) AS refused""",
    )
    with_join_operand = merged.selectExpr(
        "*",
        "int(array_position(transform(allowed, one -> isnotnull(one)), true)) - 1 AS place",
    )
    return with_join_operand.selectExpr(
        "* EXCEPT (filters, sorting, allowed, place)",
        f"""transform(array_distinct(sorting), one -> struct(
            int(array_position(array{SORT_FIELDS}, one.field)) - 1 AS field, one.descending AS descending
        )) AS sorting""",
        "transform(allowed, (listed, own_place) -> if(own_place = place, NULL, listed)) AS allowed",
        f"coalesce(get(array{OPERANDS}, place), '') AS field",
        "coalesce(get(allowed, place), array('')) AS join_values",
    )


def _prune_day_partitions(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """If the runs are partitioned by ``day``, prune the partitions outside every request's time range."""
    if "day" not in runs.columns:
        return runs
    first_day, last_day = (
        floor_divide(F.expr(bound), MICROS_PER_DAY) for bound in (_START, _END)
    )
    by_first_day = requests.filter(_IS_SATISFIABLE).groupBy(
        F.coalesce(first_day, F.lit(-_UNBOUNDED))
    )
    # Safe to collect: there is only one row per distinct start day.
    ranges = by_first_day.agg(
        F.max(F.coalesce(last_day, F.lit(_UNBOUNDED))), F.bool_or(F.expr(_IS_UNBOUNDED))
    ).collect()
    if any(is_unbounded for *_, is_unbounded in ranges):
        return runs
    merged_ranges: list[list[int]] = []
    for start, end, _ in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    return runs.filter(
        " OR ".join(
            f"unix_date(day) BETWEEN {start} AND {end}" for start, end in merged_ranges
        )
        or "false"
    )


def _with_time_buckets(
    requests: DataFrame, min_micros: int, max_micros: int
) -> DataFrame:
    """Add ``scale`` and ``cells``. Ranges are clamped to the history's bounds, which makes open-ended ranges finite."""
    clamped = requests.selectExpr(
        "*",
        f"greatest({_START}, {min_micros}L) - {min_micros}L AS first",
        f"least({_END}, {max_micros}L) - {min_micros}L AS last",
    )
    steps = f"int(greatest(floor((log2(last - first + 1) - {_FINEST_SCALE}) / {_SCALE_STEP}), 0))"
    scale = f"if(field IN {_ID_FIELDS} OR {_IS_UNBOUNDED}, {_ALL_TIME}, {_FINEST_SCALE} + {_SCALE_STEP} * {steps})"
    buckets = "sequence(shiftright(first, scale), shiftright(last, scale))"
    return clamped.selectExpr("*", f"{scale} AS scale").selectExpr(
        *_PROBE_COLUMNS,
        "reason",
        "join_values",
        f"if({_IS_SATISFIABLE} AND first <= last, {buckets}, array()) AS cells",
    )


@cache
def _probe_stats() -> Column:
    """Aggregate the total probe bytes, the routes in use (at most 12 per operand) and the maximum sort key count."""
    n_buckets, n_values = (
        F.size(name).cast("bigint") for name in ("cells", "join_values")
    )
    bytes_per_bucket = n_values * estimate_join_row_bytes(
        *_PROBE_COLUMNS, "cells"
    ) + F.octet_length(F.col("join_values").cast("string"))
    return F.struct(
        total(n_buckets * bytes_per_bucket),
        F.collect_set(F.when(n_buckets > 0, F.struct("field", "scale"))),
        F.zeroifnull(F.max(F.when(n_buckets > 0, F.size("sorting")))),
    )


def _probes(requests: DataFrame) -> DataFrame:
    """Return one probe row per request, time bucket and join value."""
    by_bucket = requests.selectExpr("*", "explode(cells) AS cell")
    return by_bucket.selectExpr(
        *_PROBE_COLUMNS, "cell", "explode(join_values) AS value"
    )


def _explode_runs_by_route(
    runs: DataFrame, routes: list[tuple[str, int]], min_micros: int
) -> DataFrame:
    """Return one row per run and route, with the join key for that route."""

    def build_join_key(field: str, scale: int) -> str:
        value = RUN_FIELDS[field][0] if field else "''"
        bucket = (
            "0L"
            if scale == _ALL_TIME
            else f"shiftright(unix_micros(last_updated) - {min_micros}L, {scale})"
        )
        return f"struct('{field}' AS field, {scale} AS scale, {value} AS value, {bucket} AS cell)"

    join_keys = ", ".join(
        build_join_key(*route) for route in sorted(routes) or [("", _ALL_TIME)]
    )
    return runs.selectExpr(
        *(RUN_FIELDS[name][0] for name in SORT_FIELDS), f"inline(array({join_keys}))"
    )


def _match_condition() -> str:
    """Build the post-join SQL predicate for a probe's time range, allowlists and denylists. Nulls match no list."""
    predicates = [
        "after IS NULL OR last_updated >= after",
        "before IS NULL OR last_updated < before",
    ]
    for index, name in enumerate(OPERANDS):
        column, _ = RUN_FIELDS[name]
        predicates.append(
            f"allowed[{index}] IS NULL OR array_contains(allowed[{index}], {column})"
        )
        predicates.append(f"array_contains(refused[{index}], {column}) IS NOT TRUE")
    return " AND ".join(f"({predicate})" for predicate in predicates)


def _with_sort_keys(
    hits: DataFrame, n_sort_fields: int
) -> tuple[DataFrame, list[SortKey]]:
    """Return the matched IDs with sort keys that encode each request's order, so one sort handles all requests.

    Each sort position has an ascending and a descending column; a request leaves the unused one null.
    """

    def to_sortable_string(name: str) -> Column:
        column = F.col(RUN_FIELDS[name][0])
        return (
            column
            if name in OPERANDS
            else to_sortable_hex(
                F.unix_micros(column) if name in _TIMESTAMP_FIELDS else column
            )
        )

    order, columns = [], []
    for index, descending in product(range(n_sort_fields), (False, True)):
        entry = f"get(sorting, {index})"
        key = SortKey(f"sort_{len(order)}", descending)
        columns.append(
            f"if({entry}.descending = {descending}, get(texts, {entry}.field), NULL) AS {key.column}"
        )
        order.append(key)
    with_sort_values = hits.withColumn(
        "texts", F.array(*map(to_sortable_string, SORT_FIELDS))
    )
    return with_sort_values.selectExpr("query_id", "run_id", *columns), order
