"""Detect the storage format of an export and read it."""

from pyspark.sql import DataFrame, SparkSession

from runlens.sources.logs import read_log_files
from runlens.sources.pages import read_page_files
from runlens.sources.store import Table
from runlens.sources.tables import read_export


def open_export(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table published by a job or a folder of raw page or log files, falling back to plain Parquet."""
    published = Table(spark, location)
    if published.exists:
        return published.read()
    if table == "list_pages" and published.folder.last_name("*/*.json"):
        return read_page_files(spark, location)
    if table == "log_lines" and published.folder.last_name("*/*.log"):
        return read_log_files(spark, location)
    return read_export(spark, location, table)
