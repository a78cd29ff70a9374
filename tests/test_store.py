"""Tests for versioned tables, keyed tables and the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from runlens.session import get_shared_folder
from runlens.sources.store import Table, publish
from runlens.streaming.keyed_table import KeyedTable
from tests.helpers import make_df, sort_nulls_first, rows

DAYS_SCHEMA = "day date, value int"
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_arbitrary_string_partition_values_round_trip(spark, tmp_path):
    kinds = [
        None,
        "",
        " ",
        "a",
        "A",
        "007",
        "a/b=c",
        "%41+",
        "{*}[?]",
        "在庫",
        "(empty)",
        "..",
        "null",
    ]
    data = [(number, kind) for number, kind in enumerate(kinds)]
    assert (
        rows(publish(make_df(spark, "number int, kind string", data), tmp_path, "kind"))
        == data
    )


def test_empty_table_preserves_schema(spark, tmp_path):
    stored_df = publish(make_df(spark, DAYS_SCHEMA, []), tmp_path, "day")
    assert stored_df.dtypes == [("day", "date"), ("value", "int")]
    assert stored_df.isEmpty()


def test_reading_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "missing").read()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(3), tmp_path)
    with pytest.raises(PySparkException):
        publish(
            spark.range(100).filter(F.isnull(F.assert_true(F.col("id") < 99))), tmp_path
        )
    assert rows(Table(spark, tmp_path).read()) == [(0,), (1,), (2,)]


def test_replace_days_does_not_rewrite_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, "day").replace(
        make_df(spark, DAYS_SCHEMA, [(FIRST, 1), (SECOND, 2), (None, 3)])
    )
    untouched_files = {file for file in table.read().inputFiles() if str(FIRST) in file}
    table.replace_days(make_df(spark, DAYS_SCHEMA, [(None, 4)]), [SECOND, None])
    assert rows(Table(spark, tmp_path).read()) == [(None, 4), (FIRST, 1)]
    assert untouched_files < set(table.read().inputFiles())


def test_partition_column_filter_prunes_partitions(spark, tmp_path):
    stored_df = publish(
        make_df(spark, "kind string, value int", [("a", 1), ("b", 2)]), tmp_path, "kind"
    )
    for file in tmp_path.glob("*/kind=b/*.parquet"):
        file.write_text("corrupted on purpose for this test")
    assert rows(stored_df.filter("kind = 'a'")) == [("a", 1)]


def test_conflicting_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert Table(spark, tmp_path).read().count() == 1


def test_replace_deletes_nothing_and_unused_writes_are_listed(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, tmp_path).replace(spark.range(1))
    previous_df = table.read()
    table.replace(spark.range(2))
    assert (previous_df.count(), (tmp_path / "notes.txt").exists()) == (1, True)
    assert [Path(folder).name[:16] for folder in table.unused_writes()] == [
        "write=0000000001"
    ]


def test_upsert_keeps_latest_version_per_key_and_compacts_writes(spark, tmp_path):
    table, expected = KeyedTable(spark, tmp_path, ["key"], ["version"]), {}
    for batch in range(10):
        data = [
            (key, (key * 7 + batch * 3) % 10)
            for key in range(batch * 20, batch * 20 + 60)
        ]
        table.upsert(make_df(spark, "key int, version int", data * 2))
        expected |= {key: max(version, expected.get(key, 0)) for key, version in data}
    assert rows(table.read()) == sort_nulls_first(expected.items())
    assert len(table.version.writes) <= 5


def test_writer_expires_only_its_own_writes(spark, tmp_path):
    def make_day_df(value, day):
        return make_df(spark, DAYS_SCHEMA, [(day, value)])

    previous_run_df = (
        Table(spark, tmp_path, "day").replace(make_day_df(0, SECOND)).read()
    )
    table = Table(spark, tmp_path).replace(
        make_day_df(1, FIRST).union(make_day_df(1, SECOND))
    )
    for value in (2, 3, 4):
        table.replace_days(make_day_df(value, SECOND), [SECOND]).expire(keep=2)
    assert rows(Table(spark, tmp_path).read()) == [(FIRST, 1), (SECOND, 4)]
    assert rows(previous_run_df) == [(SECOND, 0)]
    assert sorted(int(file.stem) for file in tmp_path.glob("_versions/*.json")) == [
        1,
        4,
        5,
    ]
    assert sorted(
        int(folder.parent.name[6:16]) for folder in tmp_path.glob("write=*/day=*")
    ) == [1, 2, 4, 5]


def test_shared_folder_is_read_from_session_config():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
