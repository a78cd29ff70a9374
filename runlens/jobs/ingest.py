"""Jobs that ingest raw pages and log lines into typed tables.

Each job parses its input once and maintains two tables under ``output``: the target table, which it returns, and
``quarantine``, which holds rejected input with the reason. Loads are incremental and idempotent, and exports may
arrive in any order. The catalog is the exception: use ``sync_catalog`` for subsequent exports.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import total
from runlens.functions.times import utc_day
from runlens.operators.ingest import (
    FETCH_ORDER,
    get_latest_artifacts,
    get_latest_attempts,
    get_latest_runs,
)
from runlens.operators.run_state import recency_order
from runlens.plans.materialize import cached
from runlens.sources import logs, pages
from runlens.sources.fields import Field
from runlens.sources.store import Table, publish
from runlens.sources.updates import KNOWN_NEW, append_new_rows, upsert_by_day
from runlens.vocabulary import LISTED_KINDS


def ingest_runs(list_pages: DataFrame, output: str) -> DataFrame:
    """Load run pages into ``runs``: one row per run, partitioned by the day of its last update."""
    table = Table(list_pages.sparkSession, f"{output}/runs", "day", sort_by=["run_id"])
    with quarantining(
        list_pages, [pages.RUN_ENTITY], pages.RUN_FIELDS, output
    ) as records:
        runs = get_latest_runs(records).withColumn("day", utc_day("last_updated"))
        upsert_by_day(table, runs, "run_id", recency_order(*FETCH_ORDER))
    return table.read()


def ingest_attempts(
    list_pages: DataFrame, output: str, activity_runs: DataFrame | None = None
) -> DataFrame:
    """Load activity pages into ``attempts``: one row per attempt, including undeclared keys, partitioned by start day.

    The most recently fetched record of an attempt overwrites its entire stored row. ``activity_runs`` seeds the
    table and is read only on the initial load.
    """
    table = Table(
        list_pages.sparkSession,
        f"{output}/attempts",
        "day",
        sort_by=["pipeline_run_id"],
    )
    day = utc_day("activity_run_start")
    initial_attempts = (
        None
        if activity_runs is None
        else activity_runs.distinct().withColumn("day", day)
    )
    with quarantining(
        list_pages, [pages.ACTIVITY_ENTITY], pages.ACTIVITY_FIELDS, output
    ) as records:
        upsert_by_day(
            table,
            get_latest_attempts(records).withColumn("day", day),
            "activity_run_id",
            FETCH_ORDER,
            initial_attempts,
        )
    return table.read()


def ingest_catalog(list_pages: DataFrame, output: str) -> DataFrame:
    """Build ``catalog`` from the listings of all artifact kinds: one row per artifact, partitioned by kind."""
    with quarantining(
        list_pages, LISTED_KINDS, pages.ARTIFACT_FIELDS, output
    ) as records:
        return publish(
            get_latest_artifacts(records).drop(*FETCH_ORDER),
            f"{output}/catalog",
            "kind",
        )


def ingest_log(log_lines: DataFrame, output: str) -> DataFrame:
    """Load log lines into ``log``: one typed row per host and line number, partitioned by day."""
    stored_log = StoredLog(log_lines.sparkSession, output)
    stored_log.add(logs.get_main_log_lines(log_lines))
    return stored_log.records.read()


class StoredLog:
    """The typed log table and its quarantine table.

    A third table tracks each host's highest line number as a high-water mark. Lines above it are guaranteed to be
    new, so a batch that contains only appended lines reads no stored log rows, regardless of table size.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.records = Table(spark, f"{output}/log", "day")
        self.quarantine = Table(spark, f"{output}/quarantine")
        self._reached = Table(spark, f"{output}/reached")

    def add(self, lines: DataFrame) -> None:
        """Parse distinct lines with their ``LINE_POSITION_COLUMNS`` and append those not yet in either table."""
        high_water_marks = self._reached_so_far()
        if high_water_marks is not None:
            is_known_new = F.expr("reached IS NULL OR line_no > reached")
            lines = (
                lines.join(high_water_marks, "host_name", "left")
                .withColumn(KNOWN_NEW, is_known_new)
                .drop("reached")
            )
        else:
            lines = lines.withColumn(KNOWN_NEW, F.lit(True))
        with cached(logs.parse_lines(lines)) as parsed:
            # Update the high-water marks first, so an interrupted job can leave them too high but never too low.
            counts = self._note_highest(
                parsed,
                high_water_marks,
                bad=F.isnotnull("bad_line"),
                doubtful=~F.col(KNOWN_NEW),
            )
            malformed = parsed.filter("bad_line IS NOT NULL")
            rejected = malformed.selectExpr(
                *logs.LINE_POSITION_COLUMNS,
                "'not a JSON object' AS problem",
                "bad_line AS line",
                KNOWN_NEW,
            )
            records = (
                parsed.filter("bad_line IS NULL")
                .drop("bad_line")
                .withColumn("day", utc_day("logged_at"))
            )
            writes = (
                (self.quarantine, rejected, counts["bad"]),
                (self.records, records, counts["lines"] - counts["bad"]),
            )
            for table, rows, row_count in writes:
                if row_count or not table.exists:
                    append_new_rows(
                        table, rows, logs.LINE_KEY, all_new=not counts["doubtful"]
                    )
                table.expire()

    def _reached_so_far(self) -> DataFrame | None:
        """Return high-water marks (``host_name, reached``), rebuilt if missing, or None before the initial load."""
        if self.records.exists and not self._reached.exists:
            self._note_highest(
                *(
                    table.read().select(*logs.LINE_KEY)
                    for table in (self.records, self.quarantine)
                )
            )
        return self._reached.read() if self._reached.exists else None

    def _note_highest(
        self,
        lines: DataFrame,
        other_line_numbers: DataFrame | None,
        **conditions: Column,
    ) -> dict[str, int]:
        """Update the high-water marks and, in the same pass, count ``lines`` in total and per condition."""
        flags = {"lines": F.lit(True), **conditions}
        observation = Observation()
        line_numbers = lines.withColumns(flags).select(
            "host_name", F.col("line_no").alias("reached"), *flags
        )
        if other_line_numbers is not None:
            line_numbers = line_numbers.unionByName(
                other_line_numbers.toDF("host_name", "reached"),
                allowMissingColumns=True,
            )
        count_exprs = (F.count_if(name).alias(name) for name in flags)
        host_stats = line_numbers.groupBy("host_name").agg(
            F.max("reached").alias("reached"), *count_exprs
        )
        observed = host_stats.observe(
            observation, *(total(name).alias(name) for name in flags)
        )
        self._reached.replace(observed.drop(*flags)).expire()
        return observation.get


@contextmanager
def quarantining(
    list_pages: DataFrame, entities: Sequence[str], fields: Sequence[Field], output: str
) -> Iterator[DataFrame]:
    """Explode pages into records, cache them for the ``with`` block, and quarantine invalid pages and records."""
    with cached(pages.explode_records(list_pages, entities, fields)) as records:
        quarantine = Table(list_pages.sparkSession, f"{output}/quarantine")
        append_new_rows(
            quarantine, pages.get_rejected_records(records), ["entity", *FETCH_ORDER]
        )
        yield records
