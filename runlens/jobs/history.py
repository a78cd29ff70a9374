"""Jobs that incrementally update the stored run history and its daily metrics from polled snapshots.

Both tables are partitioned by the day of a run's last update. A batch of snapshots rewrites only the partitions that
its runs move into or out of. The daily table records the version of the runs table it was computed from, so after an
interruption the next job can identify the stale partitions.
"""

from pyspark.sql import DataFrame

from runlens.functions.times import utc_day
from runlens.operators import metrics
from runlens.operators.run_state import (
    get_latest_snapshots,
    recency_order,
    with_poll_id,
)
from runlens.sources.store import Table
from runlens.sources.updates import upsert_by_day

# Run columns required to compute the daily metrics.
_STATE_COLUMNS = (
    "run_id",
    "pipeline_name",
    "status",
    "duration_ms",
    "last_updated",
    "poll_id",
)


def refresh_daily_metrics(
    run_history: DataFrame, run_snapshots: DataFrame, output: str
) -> DataFrame:
    """Refresh the five health metrics per day and workflow from a run history and a batch of snapshots.

    Metrics use the latest snapshot of each run seen by this or any earlier refresh. Those snapshots are stored
    alongside the table, so the result does not depend on whether they are ever merged into the history.
    """
    spark = run_snapshots.sparkSession
    daily_table = Table(spark, output, "day")
    state_table = Table(spark, f"{output}/run_states", "day")
    history = with_poll_id(run_history).select(*_STATE_COLUMNS)
    snapshots = run_snapshots.select(*_STATE_COLUMNS)
    if state_table.exists:
        snapshots = snapshots.unionByName(history)
    else:
        _refresh_changed_days(
            daily_table, state_table.replace(_with_day_column(history))
        )
    _upsert_runs(state_table, snapshots)
    return _refresh_changed_days(daily_table, state_table).read()


def merge_snapshots(
    run_snapshots: DataFrame,
    output: str,
    run_history: DataFrame | None = None,
    daily_output: str | None = None,
) -> DataFrame:
    """Upsert each run's latest snapshot into the history table, and refresh the daily table if one is given.

    ``run_history`` seeds the table and is needed only for the initial load. Returns the stored history
    with the ``action`` that this batch took on each run: inserted, updated or kept.
    """
    table = Table(run_snapshots.sparkSession, output, "day", sort_by=["run_id"])
    actions = _upsert_runs(
        table,
        run_snapshots.drop("received_at"),
        None if run_history is None else _with_day_column(run_history),
    )
    if daily_output:
        _refresh_changed_days(Table(table.spark, daily_output, "day"), table)
    return table.read().join(actions, "run_id", "left").fillna({"action": "kept"})


def _upsert_runs(
    runs_table: Table, snapshots: DataFrame, initial_runs: DataFrame | None = None
) -> DataFrame:
    return upsert_by_day(
        runs_table,
        _with_day_column(get_latest_snapshots(snapshots)),
        "run_id",
        recency_order("poll_id"),
        initial_runs,
    )


def _refresh_changed_days(daily_table: Table, runs_table: Table) -> Table:
    """Recompute metrics for the days whose runs have changed since the daily table was last refreshed."""
    checkpoint = daily_table.version.notes
    current = {
        "source": runs_table.folder.qualified,
        "source_version": runs_table.version.number,
    }
    if checkpoint.get("source") != current["source"]:
        return daily_table.replace(metrics.daily(runs_table.read()), **current)
    if checkpoint != current:
        stale_days = runs_table.days(written_after=checkpoint["source_version"]) | (
            daily_table.days() - runs_table.days()
        )
        daily_table.replace_days(
            metrics.daily(runs_table.read_stored(partitions=stale_days)),
            stale_days,
            **current,
        )
    return daily_table


def _with_day_column(runs: DataFrame) -> DataFrame:
    return runs.withColumn("day", utc_day("last_updated"))
