"""Reconstruct run state over time from polled snapshots that may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.plans.latest import latest
from runlens.plans.ordered import after, before, running, through
from runlens.vocabulary import FINISHED_STATUSES, STATUS_PROGRESSION

# 1-based position of a status in the run lifecycle; 0 for an unknown status.
STATUS_RANK = f"array_position(array{STATUS_PROGRESSION}, status)"


def recency_order(*tie_breakers: str) -> list[Column | str]:
    """Return the keys that order a run's records by recency: update time, status rank, then ``tie_breakers``."""
    return ["last_updated", F.expr(STATUS_RANK), *tie_breakers]


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per run. Arrival time is ignored, so a stale snapshot never replaces a newer one."""
    return latest(snapshots, ["run_id"], recency_order("poll_id"))


def with_poll_id(history: DataFrame) -> DataFrame:
    """Ensure the history has a ``poll_id`` column, which is null for rows that did not come from a poll."""
    return (
        history
        if "poll_id" in history.columns
        else history.withColumn("poll_id", F.lit(None).cast("bigint"))
    )


def build_status_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse each run's consecutive polls with the same status into one row per period.

    ``valid_to`` is the start of the next period. ``after_finish`` flags periods that follow a terminal status,
    which should not happen. Polls without an update time cannot be ordered and are dropped.
    """
    polls = (
        snapshots.filter("last_updated IS NOT NULL")
        .select(
            "run_id",
            "last_updated",
            F.expr(STATUS_RANK).alias("rank"),
            "poll_id",
            "status",
        )
        .distinct()
    )
    order = ["last_updated", "rank", "poll_id"]
    annotated_polls = running(
        polls,
        ["run_id"],
        order,
        previous=before(F.max, F.struct(*order, "status")),
        after_finish=before(F.max, F.col("status").isin(*FINISHED_STATUSES)),
        later_polls=after(F.sum, F.lit(1)),
    )
    period_starts = annotated_polls.filter("NOT previous.status <=> status").selectExpr(
        "run_id",
        *order,
        "status",
        "after_finish",
        "coalesce(later_polls, 0) + 1 AS polls_left",
    )
    periods = running(
        period_starts,
        ["run_id"],
        order,
        period_no=through(F.sum, F.lit(1)),
        following=after(F.min, F.struct(*order, "polls_left")),
    )
    return periods.selectExpr(
        "run_id",
        "period_no",
        "status",
        "last_updated AS valid_from",
        "following.last_updated AS valid_to",
        "polls_left - coalesce(following.polls_left, 0) AS polls",
        "coalesce(after_finish, false) AS after_finish",
    )
