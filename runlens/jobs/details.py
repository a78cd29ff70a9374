"""A run details store that supports point lookups and pagination without scanning the full history.

No single sort order suits both access patterns, so the store has three tables:

- ``runs`` and ``attempts`` are bucketed by a hash of the run id. A lookup reads one bucket, whose files are sorted
  by that id and have Bloom filters on it, so it decodes about one Parquet page per column.
- ``timeline`` is a copy of ``runs``, partitioned by day and sorted by time.
"""

from datetime import datetime
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.times import utc_day, in_time_range
from runlens.jobs.paging import seek_page
from runlens.operators import run_details
from runlens.operators.runs import PAGING_ORDER, Cursor
from runlens.plans.latest import split_duplicate_candidates
from runlens.sources.store import Table, publish_if_requested

_RUNS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 16


def publish_run_details(
    run_history: DataFrame,
    activity_runs: DataFrame,
    trigger_runs: DataFrame,
    output: str,
) -> DataFrame:
    """Publish each run's trigger and progress, with all run fields and attempts, for lookups and pagination.

    Each table is replaced atomically, so an interrupted job leaves every table readable. Reruns are idempotent.
    """
    spark = run_history.sparkSession
    buckets = max(_MIN_BUCKETS, run_history.count() // _RUNS_PER_BUCKET)
    duplicate_candidates, unique_attempts = split_duplicate_candidates(
        activity_runs, ["activity_run_id"]
    )
    attempts = _publish_by_id(
        unique_attempts.union(duplicate_candidates.distinct()),
        "pipeline_run_id",
        buckets,
        f"{output}/attempts",
    )
    # The published attempts are deduplicated and clustered by run, so partial aggregation reduces the shuffle.
    details = run_details.enrich_runs(run_history, attempts, trigger_runs).withColumn(
        "day", utc_day("last_updated")
    )
    details = (
        Table(spark, f"{output}/timeline", "day", sort_by=PAGING_ORDER)
        .replace(details)
        .read()
        .drop("day")
    )
    return _publish_by_id(details, "run_id", buckets, f"{output}/runs")


def show_run_details(
    spark: SparkSession,
    store: str,
    run_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
    output: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the published details of one run and its attempts, optionally filtering the attempts by start time."""
    attempts = _lookup_run(spark, f"{store}/attempts", run_id).filter(
        in_time_range("activity_run_start", start, end)
    )
    return (
        publish_if_requested(
            _lookup_run(spark, f"{store}/runs", run_id), output and f"{output}/details"
        ),
        publish_if_requested(attempts, output and f"{output}/attempts"),
    )


def page_run_details(
    spark: SparkSession,
    store: str,
    cursor_updated: datetime | None = None,
    cursor_run_id: str | None = None,
    page_size: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Return the page of published runs after a cursor, or the first page, by ascending update time and then id."""
    page = seek_page(
        _get_published_table(spark, f"{store}/timeline"),
        Cursor.of(cursor_updated, cursor_run_id),
        page_size,
    )
    return publish_if_requested(page.drop("day"), output)


def _publish_by_id(rows: DataFrame, key: str, buckets: int, location: str) -> DataFrame:
    bucketed = rows.withColumn("bucket", F.crc32(key) % buckets)
    table = Table(rows.sparkSession, location, "bucket", sort_by=[key])
    return table.replace(bucketed, buckets=buckets).read().drop("bucket")


def _lookup_run(spark: SparkSession, location: str, run_id: str) -> DataFrame:
    table = _get_published_table(spark, location)
    [key], bucket = (
        table.sort_by,
        crc32(run_id.encode()) % table.version.notes["buckets"],
    )
    return (
        table.read_stored(partitions=[bucket])
        .filter(F.col(key) == run_id)
        .drop("bucket")
    )


def _get_published_table(spark: SparkSession, location: str) -> Table:
    table = Table(spark, location)
    if not table.exists:
        raise ValueError(f"no run details have been published at {location}")
    return table
