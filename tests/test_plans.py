"""Test the skew-safe building blocks against brute-force reference implementations."""

import random
from collections import Counter
from functools import reduce
from graphlib import CycleError, TopologicalSorter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.plans import graphs, joins
from runlens.plans.joins import join_summary, range_join
from runlens.plans.latest import latest
from runlens.plans.ordered import (
    after,
    before,
    descending,
    top_n_per_group,
    number_and_count,
    number_rows,
    running,
    through,
)
from runlens.session import configure, settings
from tests.helpers import at, make_df, sort_nulls_first, rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_skewed_rows(count: int = 600) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 5 + ["a", "b", "z"]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-9, 99)]))
        for position in range(count)
    ]


def test_running_aggregates_carry_across_partitions(spark):
    data = make_skewed_rows()
    result_df = running(
        make_df(spark, "key string, place int, value bigint", data),
        ["key"],
        [descending("place")],
        total=through(F.sum, "value"),
        high=before(F.max, "value"),
        low=after(F.min, "value"),
    )

    def agg(func, key, in_frame):
        values = [
            value
            for row_key, pos, value in data
            if row_key == key and in_frame(pos) and value is not None
        ]
        return func(values) if values else None

    assert rows(result_df) == sort_nulls_first(
        (
            key,
            pos,
            value,
            agg(sum, key, pos.__le__),
            agg(max, key, pos.__lt__),
            agg(min, key, pos.__gt__),
        )
        for key, pos, value in data
    )


def test_running_aggregate_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000).withColumn("key", F.lit("hot"))
    numbered_df = running(skewed_df, ["key"], ["id"], row_no=through(F.sum, F.lit(1)))
    actual = rows(
        numbered_df.select("id", "row_no", F.spark_partition_id().alias("task"))
    )
    assert [row_no for _, row_no, _ in actual] == list(range(1, 8001))
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2000


def test_number_and_count_assigns_global_row_numbers(spark):
    data = make_skewed_rows()
    numbered_df, count = number_and_count(
        make_df(spark, "key string, place int, value int", data), ["key", "place"]
    )
    expected = sorted(data, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert count == len(data)
    assert rows(numbered_df, "row_no", "place") == [
        (row_no, row[1]) for row_no, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0])
def test_number_rows_within_groups(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    data = [(key, pos) for key, pos, _ in make_skewed_rows()]
    numbered_df = number_rows(
        make_df(spark, "key string, place int", data), [descending("place")], by=["key"]
    )
    expected = [
        (key, pos, sum(row_key == key and row_pos >= pos for row_key, row_pos in data))
        for key, pos in data
    ]
    assert rows(numbered_df) == sort_nulls_first(expected)


def test_number_rows_spreads_hot_key_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(8000).withColumn("key", F.lit("hot")), ["id"], by=["key"]
    )
    actual = rows(
        numbered_df.select("id", "row_no", F.spark_partition_id().alias("task"))
    )
    assert [row_no for _, row_no, _ in actual] == list(range(1, 8001))
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2000


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_n_per_group_below_and_above_threshold(spark, limit):
    df = spark.range(3000).selectExpr("id % 2 AS key", "id")
    expected = [(i % 2, i, i // 2 + 1) for i in range(2 * limit)]
    assert rows(top_n_per_group(df, ["key"], ["id"], limit)) == sorted(expected)


def test_latest_returns_one_whole_row_per_key(spark):
    df = make_df(
        spark,
        "key string, version int, value string",
        [("a", 1, "old"), ("a", 2, None), ("b", None, "x")],
    )
    assert rows(latest(df, ["key"], ["version"])) == [("a", 2, None), ("b", None, "x")]


def test_join_summary_uses_skew_join_for_hot_key(spark):
    ids_df = spark.range(0, 200_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "md5(string(id))"
    )
    summary_df = spark.range(5000).groupBy((F.col("id") % 1000).alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(configure(spark), skew_conf):
        joined_df = join_summary(facts_df, summary_df, "key", "left")
        assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_range_join_matches_points_to_half_open_ranges(spark):
    rng = random.Random(5)

    def random_ts():
        return at(rng.choice([-20_000, 1, 1, 2, 300]), rng.randrange(8) / 4)

    points = [
        (rng.choice("ab"), i, rng.choice([None, random_ts(), random_ts()]))
        for i in range(150)
    ]
    ranges = [
        (rng.choice("abc"), i, random_ts(), random_ts() if i % 6 else None)
        for i in range(90)
    ]
    joined_df = range_join(
        make_df(spark, "key string, point int, time timestamp", points * 2),
        make_df(
            spark, "key string, range int, since timestamp, until timestamp", ranges
        ),
        key="key",
        time="time",
        start="since",
        end="until",
    )
    assert rows(joined_df, "range", "point") == [
        (range_id, point_id)
        for range_key, range_id, start, end in ranges
        for point_key, point_id, timestamp in points
        if range_key == point_key and timestamp and end and start <= timestamp < end
    ]


def random_successors(seed: int) -> dict[int, int]:
    """Build a successor map with a 100-edge chain, a cycle with a tail, a self-loop and a random subgraph."""
    rng = random.Random(seed)
    subgraph = {node: rng.randrange(200, 290) for node in range(200, 280)}
    return (
        {node: node + 1 for node in range(100)}
        | {150: 151, 151: 152, 152: 153, 153: 151, 160: 160}
        | subgraph
    )


def get_successor_path(successors: dict, node) -> list:
    path = [node]
    while path[-1] in successors and successors[path[-1]] not in path:
        path.append(successors[path[-1]])
    return path


def test_find_roots(spark):
    parents = random_successors(1)
    paths = {node: get_successor_path(parents, node) for node in parents}
    assert rows(
        graphs.find_roots(make_df(spark, "node int, parent int", parents.items()))
    ) == [
        (
            node,
            parents[node],
            *((None, None) if path[-1] in parents else (path[-1], len(path) - 1)),
        )
        for node, path in paths.items()
    ]


def test_walk_chains(spark):
    successors = random_successors(2)
    starts = (0, 150, 160, 170, 200)
    bounds = (
        dict.fromkeys(range(101), 101)
        | dict.fromkeys(range(150, 154), 4)
        | {160: 1, 170: 1}
    )
    bounds |= dict.fromkeys(range(200, 290), 90)
    links = [
        (node, successors.get(node), node in starts, bound)
        for node, bound in bounds.items()
    ]
    visits_df = graphs.walk_chains(
        make_df(
            spark,
            "node bigint, successor bigint, is_start boolean, bound bigint",
            links,
        )
    )
    expected = [
        (node, step)
        for start in starts
        for step, node in enumerate(get_successor_path(successors, start))
    ]
    assert rows(visits_df) == sorted(expected)


def random_edges(seed: int) -> set[tuple[int, int]]:
    """Build edges for a random DAG, a 40-edge chain leading into it, and a cycle with one incoming edge."""
    rng = random.Random(seed)
    dag_edges = {(node, rng.randrange(node)) for node in range(3, 30) for _ in range(2)}
    return (
        dag_edges
        | {(node + 1, node) for node in range(29, 69)}
        | {(80, 81), (81, 82), (82, 80), (82, 1), (83, 80)}
    )


def test_compute_longest_paths(spark, saved_stages):
    edges = random_edges(4)
    adjacency = {
        node: {target for source, target in edges if source == node}
        for node, _ in edges
    }
    sorter, lengths = TopologicalSorter(adjacency), {}
    with pytest.raises(CycleError):
        sorter.prepare()
    while ready := sorter.get_ready():
        for node in ready:
            lengths[node] = max(
                (lengths[target] + 1 for target in adjacency.get(node, ())), default=0
            )
        sorter.done(*ready)
    result_df = graphs.compute_longest_paths(
        make_df(spark, "node int, target int", edges)
    )
    assert rows(result_df) == [(node, lengths.get(node)) for node in sorted(adjacency)]
    resolved_df = reduce(DataFrame.union, saved_stages.outputs).filter("size(open) = 0")
    assert resolved_df.count() == len(adjacency.keys() & lengths.keys())


def test_find_nodes_reaching(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_MANY_VISITED", 110)
    edges = random_edges(6)
    goals = (0, 1, 99)
    expected = []
    for goal in goals:
        visited, frontier, hops = {goal}, {goal}, 0
        while (
            frontier := {node for node, target in edges if target in frontier} - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(goal, node, hops) for node in frontier]
    result_df = graphs.find_nodes_reaching(
        make_df(spark, "goal int", zip(goals)),
        make_df(spark, "node int, target int", edges),
    )
    assert rows(result_df) == sorted(expected)
