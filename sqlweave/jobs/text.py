"""Jobs over tab-separated text lines and tar.gz archives of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlweave.functions.text import replace_blanks as clean, tab_tokens
from sqlweave.jobs.archive_load import load_archives
from sqlweave.sources.archive import expand_archives, staged_members
from sqlweave.sources.files import lines_of, split_fields
from sqlweave.sources.tables import read_table

TEXT_NAMES = "join_key_, event_id, cnt, note"


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def delimited_text_scan(spark: SparkSession, root: str, names: str = TEXT_NAMES, separator: str = "\t") -> DataFrame:
    """Tab lines split into named string columns, no header, no quoting, no trimming."""
    return split_fields(text_lines(spark, root), names, separator)


def replace_blanks(spark: SparkSession, root: str, replacement: str = " ", collapse: bool = False) -> DataFrame:
    """Each line with tabs, CR, LF and space runs replaced, then trimmed."""
    return text_lines(spark, root).select("value", clean("value", replacement, collapse).alias("cleaned"))


def token_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each tab token, most frequent first, ties by token.

    Counting is a mergeable aggregate, so a hot token is combined map-side.
    """
    tokens = lines.select(F.explode(tab_tokens(column)).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("token").asc())


def tab_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies over all text lines."""
    return token_counts(text_lines(spark, root))


def archive_ingest(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """One row per regular member of each tar.gz file: its name and UTF-8 content."""
    return expand_archives(read_table(spark, root, "archive_blobs"), fail_on_error=fail_on_error)


def archive_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies over the lines of all archive members."""
    members = archive_ingest(spark, root)
    lines = members.select(F.explode(lines_of(F.col("content_"))).alias("value"))
    return token_counts(lines)


def archive_ingest_large_members(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """One row per regular member of archives with very large or very many members, each file decompressed once."""
    members = staged_members(read_table(spark, root, "archive_drops"), fail_on_error=fail_on_error)
    return members.select("file_name_", "content_")


def archive_table_load(
    spark: SparkSession, root: str, table: str = "archive_lines", rejected: str = "archive_lines_rejected"
) -> DataFrame:
    """Load the lines of all log archives into a table partitioned by day; returns the days that were replaced."""
    files = read_table(spark, root, "archive_blobs").select("path", "content")
    more = read_table(spark, root, "archive_drops").select("path", "content")
    return load_archives(spark, files.unionByName(more), table, rejected).rows
