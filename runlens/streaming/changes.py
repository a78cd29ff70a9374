"""Derive a change stream from polled run snapshots and use it to maintain aggregates incrementally.

Each change holds a run's state ``before`` and ``after`` a batch. Aggregations retract the old state and add the new
one, so the cost of a batch scales with the number of changed runs, regardless of how many are stored.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runlens.functions import health
from runlens.functions.columns import to_sortable_hex
from runlens.operators.run_state import STATUS_RANK
from runlens.session import settings
from runlens.sources.store import Table
from runlens.streaming.feeds import for_each_batch

_STATE_SCHEMA = "pipeline_name string, status string, duration_ms bigint, last_updated bigint, poll_id bigint"
_CHANGE_SCHEMA = "run_id string, before string, after string"
_CHANGE_COLUMNS = pd.Index(["run_id", "before", "after"])
_RUNS_PER_ARROW_BATCH = 250
_POLL_BYTES_PER_MERGE = 2 * 2**20


def stream_run_changes(run_snapshots: DataFrame) -> DataFrame:
    """Return an append-mode stream of ``run_id, before, after`` for each run that has a newer poll in a batch.

    A state has ``pipeline_name, status, duration_ms, last_updated, poll_id``; ``before`` is null for a new run.
    Duplicate and stale polls are ignored. Each task pre-aggregates to its latest polls before the shuffle to limit skew
    from hot keys. Start the query inside ``limit_arrow_batch_size``.
    """
    # Pass each state to Python as a single string that sorts by recency, because pandas would round nullable integers.
    polls = run_snapshots.withColumn("last_updated", F.unix_micros("last_updated"))
    order = ("last_updated", STATUS_RANK, "poll_id")
    sort_keys = (
        F.coalesce(to_sortable_hex(F.expr(expr)), F.lit("-")) for expr in order
    )
    state_json = F.to_json(
        F.struct(*(field.split()[0] for field in _STATE_SCHEMA.split(",")))
    )
    entries = polls.select("run_id", F.concat(*sort_keys, state_json).alias("entry"))
    changes = (
        entries.mapInArrow(_get_latest_entries, entries.schema)
        .groupBy("run_id")
        .applyInPandasWithState(
            _advance,
            _CHANGE_SCHEMA,
            "entry string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .where("after IS NOT NULL")
    )
    parsed_changes = changes.withColumns(
        {column: _parse_state(column) for column in ("before", "after")}
    )
    return parsed_changes.withColumns(
        {column: _with_timestamp(column) for column in ("before", "after")}
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size to limit Python worker memory for ``stream_run_changes`` queries started in this block.

    Spark buffers two pandas DataFrames per run until an output Arrow batch is full. They use far more memory than the
    rows they contain and do not count toward the batch's byte limit.
    """
    return settings(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(_RUNS_PER_ARROW_BATCH)},
    )


def start_health_aggregation(
    run_snapshots: DataFrame,
    group_exprs: Mapping[str, Column],
    name: str,
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that maintains health counters per group of runs in ``<output>/<name>`` by applying deltas.

    ``group_exprs`` are expressions over a run's state. The table has one row per non-empty group. It records the last
    committed batch id so that a replayed batch's deltas are not applied twice.
    """
    table = Table(run_snapshots.sparkSession, f"{output}/{name}")
    signed_states = F.inline(
        F.expr(
            "array(struct(before AS state, -1 AS sign), struct(after AS state, 1 AS sign))"
        )
    )
    states = (
        stream_run_changes(run_snapshots)
        .select(signed_states)
        .where("state IS NOT NULL")
        .select("sign", "state.*")
    )
    deltas = states.select(
        *(expr.alias(column) for column, expr in group_exprs.items()),
        *(
            (counter * F.col("sign")).alias(column)
            for column, counter in health.run_counter_exprs().items()
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and table.version.notes.get("batch") == batch_id:
            # A replayed batch must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        combined = batch.unionByName(table.read()) if batch_id > 0 else batch
        totals = combined.groupBy(*group_exprs).agg(*health.sum_counter_exprs())
        table.replace(totals.where("total_runs > 0"), batch=batch_id).expire()

    with limit_arrow_batch_size(run_snapshots.sparkSession):
        return for_each_batch(deltas, process_batch, output, every, mode="append")


def _get_latest_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for polls in _coalesce_batches(batches):
        latest = polls.group_by("run_id", use_threads=False).aggregate(
            [("entry", "max")]
        )
        yield from pa.table(
            [latest["run_id"], latest["entry_max"]], schema=polls.schema
        ).to_batches()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small Arrow batches so that thousands of polls for a hot key can be pre-aggregated at once."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _POLL_BYTES_PER_MERGE:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _advance(
    key: tuple, polls: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    [before] = state.get if state.exists else [None]
    after = max(max(pdf["entry"]) for pdf in polls)
    if before is None or after > before:
        state.update((after,))
    else:
        before = after = None
    # Emit a row even for an unchanged run: Spark buffers every run's state in Python until enough rows are output.
    yield pd.DataFrame(
        np.array([[*key, before, after]], dtype=object),
        columns=_CHANGE_COLUMNS,
        dtype=object,
    )


def _parse_state(entry: str) -> Column:
    return F.from_json(F.substr(entry, F.instr(entry, "{")), _STATE_SCHEMA)


def _with_timestamp(state: str) -> Column:
    return F.col(state).withField(
        "last_updated", F.timestamp_micros(f"{state}.last_updated")
    )
