"""Keyset pagination over runs, without scanning the history before or after the requested page."""

from datetime import UTC, date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.runs import PAGING_ORDER, Cursor, next_page
from runlens.sources.store import Table

# Number of day partitions read one at a time. The batch size then grows, so a sparse history needs few reads.
_SINGLE_DAY_READS = 8


def seek_page(
    history: Table, cursor: Cursor | None = None, page_size: int = 100
) -> DataFrame:
    """Return the page immediately after a cursor from a table partitioned by the day of the last update.

    Starting at the cursor's day, scans the two sort columns of successive partitions until the page is full. Runs with
    a null timestamp come last. The other columns are read only between the cursor and the page's last timestamp.
    """
    days = _day_partitions_from_cursor(cursor, history.days())
    days_read = 0
    rows_needed = page_size
    max_updated_micros = None
    while rows_needed > 0 and days_read < len(days):
        day_batch = days[days_read : days_read + 1 + days_read // _SINGLE_DAY_READS]
        keys = next_page(
            history.read_stored(partitions=day_batch).select(*PAGING_ORDER),
            cursor,
            rows_needed,
        )
        row_count, max_updated_micros = keys.agg(
            F.count("*"), F.max(F.unix_micros("last_updated"))
        ).first()
        days_read = days_read + len(day_batch)
        rows_needed = rows_needed - row_count
    runs = history.read_stored(partitions=days[:days_read])
    if (
        rows_needed == 0
        and max_updated_micros is not None
        and None not in days[:days_read]
    ):
        runs = runs.filter(
            F.col("last_updated") <= F.timestamp_micros(F.lit(max_updated_micros))
        )
    return next_page(runs, cursor, page_size)


def _day_partitions_from_cursor(
    cursor: Cursor | None, stored_days: set[date | None]
) -> list[date | None]:
    if cursor is not None and cursor.last_updated is None:
        return [None]
    start_day = cursor.last_updated.astimezone(UTC).date() if cursor else date.min
    return [
        *sorted(day for day in stored_days if day and day >= start_day),
        *stored_days & {None},
    ]
