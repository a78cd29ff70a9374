"""Row numbers and running aggregates over groups of any size.

A window function processes each group in a single task, which fails on skewed data, such as one workflow or host
holding a third of the table. This module range-partitions rows by (group, sort keys) into partitions of roughly equal
size, so a large group spans many partitions. Windows run within each partition and are combined with offsets: the
group's partial aggregates from other partitions, taken from a summary with at most two rows per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName
from runlens.plans.joins import by_size, estimate_join_bytes
from runlens.plans.materialize import Stages, checkpoint

# A single task can quickly number a group of up to this size, so range partitioning would only add passes.
ROWS_PER_TASK = 500_000

_PARTITION_ID_COLUMN = "_slice"
_GROUP_COLUMN = "_group"

# Functions that merge two partial results of each aggregate. Null represents empty input.
_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. Nulls sort last in both directions."""

    column: str
    descending: bool = False

    def forward(self) -> Column:
        """Return the sort expression."""
        return (
            F.desc_nulls_last(self.column)
            if self.descending
            else F.asc_nulls_last(self.column)
        )

    def backward(self) -> Column:
        """Return the sort expression with both direction and null ordering reversed."""
        return (
            F.asc_nulls_first(self.column)
            if self.descending
            else F.desc_nulls_first(self.column)
        )


Order = Sequence[str | SortKey]


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame within the current row's group."""

    function: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    rows: Literal["before", "through", "after"]


def descending(column: str) -> SortKey:
    """Return a descending sort key for the column."""
    return SortKey(column, descending=True)


def sort_columns(order: Order) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``. Plain column names sort ascending."""
    return [key.forward() for key in _sort_keys(order)]


def before(
    function: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> RunningAggregate:
    """Aggregate over the rows that precede the current one."""
    return RunningAggregate(function, value, "before")


def through(
    function: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> RunningAggregate:
    """Aggregate over the current row and those that precede it."""
    return RunningAggregate(function, value, "through")


def after(
    function: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> RunningAggregate:
    """Aggregate over the rows that follow the current one."""
    return RunningAggregate(function, value, "after")


def running(
    frame: DataFrame, by: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed within each ``by`` group in the given order.

    ``order`` must be unique within a group. An aggregate over no values is null. To emulate ``lead``, use
    ``after(F.min, struct(sort keys, values))``; for ``lag``, use ``before(F.max, ...)`` with the same struct.
    """
    partitioned_df, num_partitions = _pin_range_partitions(
        frame.repartitionByRange(*by, *sort_columns(order))
    )
    partitioned_df = partitioned_df.withColumn(_GROUP_COLUMN, F.struct(*by))
    result = (
        partitioned_df.repartitionById(num_partitions, _PARTITION_ID_COLUMN)
        if num_partitions > 1
        else partitioned_df
    )
    result = result.withColumns(
        {
            name: aggregate.function(aggregate.value).over(
                _window([_PARTITION_ID_COLUMN, *by], order, aggregate.rows)
            )
            for name, aggregate in aggregates.items()
        }
    )
    if num_partitions > 1:
        # The offsets are safe to broadcast: at most two rows per partition, regardless of table size.
        result = result.join(
            F.broadcast(_compute_partition_offsets(partitioned_df, aggregates)),
            [_PARTITION_ID_COLUMN, _GROUP_COLUMN],
            "left",
        ).withColumns(
            {
                name: _COMBINERS[aggregate.function](
                    F.col(name), F.col(f"_carry_{name}")
                )
                for name, aggregate in aggregates.items()
            }
        )
    return result.select(*dict.fromkeys([*frame.columns, *aggregates]))


def number_rows(
    frame: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` in the given order, within each ``by`` group or across the whole table.

    Rows are numbered with one global sort, then each group's starting offset is subtracted. ``largest_group`` is an
    optional upper bound on the number of rows per group.
    """
    if not by:
        return number_and_count(frame, order)[0]
    if largest_group is not None and largest_group <= ROWS_PER_TASK:
        return frame.withColumn("row_no", _row_number(by, order).cast("bigint"))
    # Materialize first: a sort samples its input, which would otherwise compute the rows twice.
    stages = Stages(frame.sparkSession, "numbering")
    numbered_df = number_rows(stages.save(frame), [*by, *order]).withColumn(
        _GROUP_COLUMN, F.struct(*by)
    )
    group_starts = numbered_df.groupBy(_GROUP_COLUMN).agg(
        F.min("row_no").alias("_start")
    )
    joined_df = numbered_df.join(
        by_size(
            *stages.save_and_observe(group_starts, estimate_join_bytes(group_starts))
        ),
        _GROUP_COLUMN,
    )
    return joined_df.withColumn("row_no", F.expr("row_no - _start + 1")).drop(
        _GROUP_COLUMN, "_start"
    )


def top_n_per_group(
    frame: DataFrame, by: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``row_no``."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    if limit <= int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold a plain window is safe: each task applies the group limit before the shuffle.
        numbered_df = frame.withColumn("row_no", _row_number(by, order))
    else:
        numbered_df = number_rows(frame, order, by)
    return numbered_df.filter(F.col("row_no") <= limit).withColumn(
        "row_no", F.col("row_no").cast("bigint")
    )


def number_and_count(frame: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Add a global ``row_no`` using one distributed sort, and also return the total row count."""
    # The low 33 bits of this ID are the row's index within its partition.
    local_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned_df, num_partitions = _pin_range_partitions(
        frame.orderBy(*sort_columns(order)).withColumn("row_no", local_index)
    )
    # Only one count per partition is collected to the driver.
    partition_sizes = dict(
        partitioned_df.groupBy(_PARTITION_ID_COLUMN).count().collect()
    )
    *partition_starts, next_row_no = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ),
        initial=1,
    )
    partition_start = F.from_json(F.lit(str(partition_starts)), "array<bigint>")[
        F.col(_PARTITION_ID_COLUMN)
    ]
    return (
        partitioned_df.withColumn("row_no", partition_start + F.col("row_no")).drop(
            _PARTITION_ID_COLUMN
        ),
        next_row_no - 1,
    )


def _row_number(by: Sequence[str], order: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*sort_columns(order)))


def _pin_range_partitions(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint rows with their partition ID. Range bounds are randomly sampled, so they must not be recomputed."""
    observation = Observation()
    with_partition_id = partitioned_df.withColumn(
        _PARTITION_ID_COLUMN, F.spark_partition_id()
    )
    checkpointed_df = checkpoint(
        with_partition_id.observe(
            observation, F.max(_PARTITION_ID_COLUMN).alias("last")
        )
    )
    return checkpointed_df, (observation.get["last"] or 0) + 1


def _compute_partition_offsets(
    partitioned_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute offsets for groups that span partitions. Such a group is always the first in some partition."""
    # One row per partition, so it is safe to broadcast.
    first_groups = (
        partitioned_df.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(_GROUP_COLUMN).alias(_GROUP_COLUMN))
        .select(_GROUP_COLUMN)
    )
    partial_aggregates = (
        partitioned_df.join(F.broadcast(first_groups), _GROUP_COLUMN, "left_semi")
        .groupBy(_PARTITION_ID_COLUMN, _GROUP_COLUMN)
        .agg(
            *(
                aggregate.function(aggregate.value).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    )

    def build_offset_column(name: str, aggregate: RunningAggregate) -> Column:
        offset_window = _window(
            [_GROUP_COLUMN],
            [_PARTITION_ID_COLUMN],
            "after" if aggregate.rows == "after" else "before",
        )
        return aggregate.function(name).over(offset_window).alias(f"_carry_{name}")

    return partial_aggregates.select(
        _PARTITION_ID_COLUMN,
        _GROUP_COLUMN,
        *(
            build_offset_column(name, aggregate)
            for name, aggregate in aggregates.items()
        ),
    )


def _window(partition_columns: Sequence[str], order: Order, rows: str) -> WindowSpec:
    """Build an unbounded-preceding window, because Spark evaluates unbounded-following frames in quadratic time."""
    sort_exprs = [
        key.backward() if rows == "after" else key.forward()
        for key in _sort_keys(order)
    ]
    frame_end = Window.currentRow if rows == "through" else -1
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(*sort_exprs)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _sort_keys(order: Order) -> list[SortKey]:
    return [SortKey(key) if isinstance(key, str) else key for key in order]
