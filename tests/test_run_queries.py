"""Tests for run queries, saved queries and pagination."""

import json
import random
from datetime import UTC, datetime

import pytest

from runlens.operators import runs, saved_queries
from runlens.operators.run_query import Filter, InvalidQuery, RunQuery
from runlens.plans import ordered
from runlens.queries.runs import answer_run_queries
from runlens.sources.tables import read_table, read_tables
from tests.helpers import at, make_df, sort_nulls_first, records, rows, run

TEXT_FIELDS = {
    "runId": "run_id",
    "runGroupId": "run_group_id",
    "pipelineName": "pipeline_name",
    "status": "status",
    "message": "message",
}
SORT_FIELDS = TEXT_FIELDS | {
    "runStart": "run_start",
    "runEnd": "run_end",
    "lastUpdated": "last_updated",
    "durationInMs": "duration_ms",
}


def compute_expected_run_ids(request_json: str, history: list[dict]) -> list[str]:
    """Return the IDs of the matching runs in the requested order. Raise if the request is invalid."""
    request = {
        key: value
        for key, value in json.loads(request_json).items()
        if value is not None
    }
    assert isinstance(request.get("filters", []), list) and isinstance(
        request.get("orderBy", []), list
    )
    matches = sorted(history, key=lambda row: row["run_id"])
    for clause in request.get("filters", []):
        column, values = TEXT_FIELDS[clause["operand"]], clause["values"]
        assert isinstance(values, list) and all(
            isinstance(value, str) for value in values
        )
        should_match = {"Equals": True, "In": True, "NotEquals": False, "NotIn": False}[
            clause["operator"]
        ]
        assert "In" in clause["operator"] or len(values) == 1
        matches = [row for row in matches if (row[column] in values) == should_match]
    for bound, should_match in (
        ("lastUpdatedAfter", True),
        ("lastUpdatedBefore", False),
    ):
        if bound in request:
            cutoff = datetime.fromisoformat(request[bound])
            cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
            matches = [
                row
                for row in matches
                if row["last_updated"]
                and (row["last_updated"] >= cutoff) == should_match
            ]
    for clause in reversed(request.get("orderBy", [])):
        column, reverse = (
            SORT_FIELDS[clause["orderBy"]],
            {"ASC": False, "DESC": True}[clause["order"]],
        )
        non_null = sorted(
            (row for row in matches if row[column] is not None),
            key=lambda row: row[column],
            reverse=reverse,
        )
        matches = non_null + [row for row in matches if row[column] is None]
    return [row["run_id"] for row in matches]


def compute_expected_results(requests_df, history) -> list[tuple]:
    expected, history = [], records(history)
    for query_id, request_json in rows(requests_df):
        try:
            run_ids = compute_expected_run_ids(request_json, history)
        except (AssertionError, AttributeError, KeyError, TypeError, ValueError):
            expected.append((query_id, None, None, True))
        else:
            expected += [
                (query_id, run_id, row_no, False)
                for row_no, run_id in enumerate(run_ids, 1)
            ]
    return sort_nulls_first(expected)


def test_saved_queries_on_exported_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    tables = read_tables(spark, data_dir, "run_queries", "run_history")
    assert rows(answer_run_queries(spark, data_dir)) == compute_expected_results(
        *tables
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("rows_per_task", [ordered.ROWS_PER_TASK, 0])
def test_saved_queries_on_messy_data(spark, messy_dir, monkeypatch, rows_per_task):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", rows_per_task)
    tables = read_tables(spark, messy_dir, "run_queries", "run_history")
    result_df = saved_queries.execute_queries(*tables)
    assert rows(result_df.drop("reason")) == compute_expected_results(*tables)
    assert result_df.filter("rejected != (reason IS NOT NULL)").isEmpty()


def test_requests_may_repeat_operands_and_sort_fields(spark, messy_dir):
    rng = random.Random(3)
    history_df = read_table(spark, messy_dir, "run_history")
    history_records = records(history_df)

    def random_filter() -> dict:
        operand = rng.choice([*TEXT_FIELDS, "status", "pipelineName"])
        operator = rng.choice(["In", "NotIn"])
        sample = rng.choices(
            history_records,
            k=len(history_records) if operator == "In" else rng.randrange(3),
        )
        values = [
            value for row in sample if (value := row[TEXT_FIELDS[operand]]) is not None
        ]
        return {"operand": operand, "operator": operator, "values": values}

    def random_request() -> str:
        fields = rng.choices(list(SORT_FIELDS), k=rng.choice([0, 2, 30]))
        order_by = [
            {"orderBy": field, "order": rng.choice(["ASC", "DESC"])} for field in fields
        ]
        return json.dumps(
            {
                "filters": [random_filter() for _ in range(rng.randrange(7))],
                "orderBy": order_by,
            }
        )

    requests_df = make_df(
        spark, "run_queries", [(query_id, random_request()) for query_id in range(60)]
    )
    expected = compute_expected_results(requests_df, history_df)
    assert len({query_id for query_id, *_ in expected}) > 30
    assert (
        rows(saved_queries.execute_queries(requests_df, history_df).drop("reason"))
        == expected
    )


@pytest.mark.parametrize(("requests", "history"), [([], [run("a")]), ([(1, "{}")], [])])
def test_empty_requests_or_history_return_no_rows(
    spark, for_few_rows, requests, history
):
    assert (
        rows(
            saved_queries.execute_queries(
                make_df(spark, "run_queries", requests),
                make_df(spark, "run_history", history),
            )
        )
        == []
    )


def test_many_selective_requests_avoid_cross_join(spark, as_on_a_cluster):
    def make_request(index: int) -> dict:
        if index % 2:
            return {
                "filters": [
                    {
                        "operand": "runId",
                        "operator": "In",
                        "values": [f"r{index}", f"r{index}", "none"],
                    }
                ]
            }
        return {
            "lastUpdatedAfter": at(1, index).isoformat(),
            "lastUpdatedBefore": at(1, index + 1).isoformat(),
        }

    # A cross join of requests and runs would need 2 billion comparisons.
    requests_df = make_df(
        spark, "run_queries", [(i, json.dumps(make_request(i))) for i in range(10_000)]
    )
    history_df = make_df(
        spark,
        "run_history",
        [run(f"r{hour}", last_updated=at(1, hour)) for hour in range(200_000)],
    )
    result_df = saved_queries.execute_queries(requests_df, history_df)
    assert rows(result_df) == [(i, f"r{i}", 1, False, None) for i in range(10_000)]


def test_invalid_saved_queries_report_first_validation_error(spark):
    reasons = {
        "{": "invalid JSON",
        "[]": "not an object",
        '{"filters": {}}': "filters is not a list",
        '{"filters": [{"operand": "colour"}], "orderBy": 7}': "unknown field: colour",
        '{"filters": [{"operand": "status", "operator": "In", "values": [1]}]}': "values is not a list of strings",
        '{"filters": [{"operand": "status", "operator": "Like", "values": []}]}': "unknown operator: Like",
        '{"filters": [{"operand": "status", "operator": "Equals", "values": []}]}': "Equals takes one value",
        '{"lastUpdatedBefore": "last week"}': 'unreadable time: "last week"',
        '{"orderBy": [{"orderBy": "status", "order": "UP"}]}': "unknown direction: UP",
    }
    requests_df = make_df(spark, "run_queries", enumerate(reasons))
    result_df = saved_queries.execute_queries(
        requests_df, make_df(spark, "run_history", [run("a")])
    )
    assert rows(result_df, "query_id", "reason") == list(enumerate(reasons.values()))


def test_filters_accept_int64_limits_and_timestamps_default_to_utc():
    limits = [2**63 - 1, -(2**63)]
    request = {
        "filters": [
            {
                "operand": "durationInMs",
                "operator": "In",
                "values": list(map(str, limits)),
            }
        ]
    }
    query = RunQuery.from_request(request | {"lastUpdatedAfter": "2024-01-30"})
    assert (query.filters[0].values, query.updated_after) == (limits, at(30))


def test_cursor_without_timezone_is_rejected(spark):
    history_df = make_df(
        spark,
        "run_history",
        [run("a", last_updated=at(1)), run("b", last_updated=at(1, 0.25))],
    )
    [last] = runs.next_page(history_df, page_size=1).collect()
    with pytest.raises(ValueError, match="zone"):
        runs.next_page(history_df, runs.Cursor(last.last_updated, last.run_id))
    assert rows(
        runs.next_page(
            history_df, runs.Cursor(last.last_updated.astimezone(), last.run_id)
        ),
        "run_id",
    ) == [("b",)]


@pytest.mark.parametrize(
    ("request_", "reason"),
    [
        ("{", "invalid JSON"),
        ('{"other": NaN}', "invalid JSON"),
        ("[]", "not an object"),
        (
            {"filters": [{"operand": "colour", "operator": "In", "values": []}]},
            "unknown field",
        ),
        (
            {"filters": [{"operand": "status", "operator": "Like", "values": ["F"]}]},
            "unknown operator",
        ),
        (
            {"filters": [{"operand": "status", "operator": "Equals", "values": []}]},
            "exactly one value",
        ),
        (
            {
                "filters": [
                    {"operand": "isLatest", "operator": "Equals", "values": ["yes"]}
                ]
            },
            "not a boolean",
        ),
        (
            {
                "filters": [
                    {"operand": "durationInMs", "operator": "In", "values": ["1.5"]}
                ]
            },
            "not an integer",
        ),
        ({"orderBy": [{"orderBy": "runStart", "order": "UP"}]}, "unknown direction"),
        (
            {
                "filters": [
                    {
                        "operand": "durationInMs",
                        "operator": "In",
                        "values": [str(2**63)],
                    }
                ]
            },
            "not an integer",
        ),
        ({"lastUpdatedAfter": "last week"}, "unreadable time"),
        ({"lastUpdatedAfter": "2024-01-30x00:00:00Z"}, "unreadable time"),
    ],
)
def test_invalid_requests_are_rejected_with_reason(request_, reason):
    with pytest.raises(InvalidQuery, match=reason):
        RunQuery.from_request(request_)


@pytest.mark.parametrize(
    ("operator", "values"), [("Equals", [""]), ("In", ["", "Timeout"]), ("In", [])]
)
def test_negated_operator_returns_exact_complement(spark, messy_dir, operator, values):
    history_df = read_table(spark, messy_dir, "run_history")
    matched, unmatched = (
        rows(
            runs.filter_runs(history_df, RunQuery([Filter("message", name, values)])),
            "run_id",
        )
        for name in (operator, f"Not{operator}")
    )
    assert sorted(matched + unmatched) == rows(
        runs.filter_runs(history_df, RunQuery.from_request({})), "run_id"
    )


def test_filters_and_time_bounds_are_pushed_down(spark, data_root):
    recent_df = runs.filter_runs(
        read_table(spark, data_root / "sf0.001", "run_history"),
        runs.recent_failures(at(31)),
    )
    pushed_filters = (
        recent_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )
    assert "GreaterThanOrEqual(last_updated" in pushed_filters
    assert "EqualTo(status,Failed)" in pushed_filters


def test_cursor_pagination_returns_each_run_once(spark, messy_dir):
    history_df = read_table(spark, messy_dir, "run_history")
    seen, cursor = [], None
    for page in records(
        runs.build_page_index(history_df, page_size=28).orderBy("page_no")
    ):
        fetched = [
            row["run_id"]
            for row in records(runs.next_page(history_df, cursor, page_size=28))
        ]
        assert (len(fetched), fetched[0], fetched[-1]) == (
            page["runs"],
            page["first_run_id"],
            page["cursor_run_id"],
        )
        seen, cursor = seen + fetched, runs.Cursor(
            page["cursor_updated"], page["cursor_run_id"]
        )
    assert runs.next_page(history_df, cursor).isEmpty()
    assert sorted(zip(seen)) == rows(history_df, "run_id")


def test_page_index_with_page_size_one(spark):
    pages_df = runs.build_page_index(
        make_df(spark, "run_history", [run("a"), run("b")]), page_size=1
    )
    assert rows(pages_df, "page_no", "runs", "first_run_id", "has_next") == [
        (1, 1, "a", True),
        (2, 1, "b", False),
    ]


def test_get_latest_for_workflow_edge_cases(spark):
    named_runs = [run("a", run_start=at(1)), run("b", run_start=at(2))]
    history_df = make_df(
        spark, "run_history", [*named_runs, run("c", pipeline_name="")]
    )
    assert rows(runs.get_latest_for_workflow(history_df, "load", 1), "run_id") == [
        ("b",)
    ]
    assert rows(runs.get_latest_for_workflow(history_df, ""), "run_id") == [("c",)]
    assert runs.get_latest_for_workflow(history_df, "load", 0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        runs.get_latest_for_workflow(history_df, "load", -1)
