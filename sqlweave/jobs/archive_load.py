"""Load tab-separated log lines out of tar.gz files into a typed table, malformed lines set apart.

The archives are read once. One write parts good lines from the others and
counts both; the table and the quarantine are then filled from these files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sqlweave.session import staging_dir, work_dir
from sqlweave.sinks.partitions import (
    create_partitioned_table,
    overwrite_partition,
    overwrite_staged_partitions,
    unsorted_writes,
)
from sqlweave.sources.archive import staged_members

GOOD = "dt string, file_name_ string, join_key_ string, event_id string, cnt bigint, note string"
REJECTED = "load string, path string, file_name_ string, line string"


@dataclass(frozen=True)
class ArchiveLoad:
    """The table's rows of all days in the load, and the lines that went to the table and to the quarantine."""

    rows: DataFrame
    good: int
    rejected: int


def member_lines(content: Column) -> Column:
    """The lines of a text, split at LF only; a final LF adds no line and an empty text has none."""
    body = F.when(F.endswith(content, F.lit("\n")), F.expr("left(content_, length(content_) - 1)")).otherwise(content)
    return F.when(F.length(content) > 0, F.split(body, "\n", -1)).otherwise(F.array().cast("array<string>"))


def typed_lines(members: DataFrame) -> DataFrame:
    """Every line with its fields as the table wants them, and whether it is ``good``.

    A good line has four fields, the third a number of digits only that fits 64 bits,
    and stands in a member called ``logs/<day>/<name>`` with a valid day.
    """
    day = F.regexp_extract("file_name_", r"\Alogs/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\z", 1)
    lines = members.select("path", "file_name_", day.alias("dt"), F.explode(member_lines(F.col("content_"))).alias("line"))
    lines = lines.withColumn("field", F.split("line", "\t", -1))
    number = F.when(F.get("field", F.lit(2)).rlike(r"\A[0-9]+\z"), F.get("field", F.lit(2)).try_cast("bigint"))
    good = (F.size("field") == 4) & number.isNotNull() & F.col("dt").try_cast("date").isNotNull()
    return lines.select(
        "path",
        "line",
        F.coalesce(good, F.lit(False)).alias("good"),
        "dt",
        "file_name_",
        F.get("field", F.lit(0)).alias("join_key_"),
        F.get("field", F.lit(1)).alias("event_id"),
        number.alias("cnt"),
        F.get("field", F.lit(3)).alias("note"),
    )


def _ensure(spark: SparkSession, table: str, schema: str, partition_by: str) -> None:
    if not spark.catalog.tableExists(table):
        create_partitioned_table(spark, spark.createDataFrame([], schema), table, [partition_by], work_dir(spark, table), "parquet")


def load_archives(
    spark: SparkSession, files: DataFrame, table: str, rejected: str, load: str = "all", fail_on_error: bool = False
) -> ArchiveLoad:
    """Load the archives in ``files`` (path, content) into ``table``, one partition per day.

    The partitions of all days in the load are replaced, other days stay. All
    other lines replace partition ``load`` of the table ``rejected``, with the archive and
    member that they come from. A rerun therefore changes nothing. Tables are
    created where they do not exist; damaged archives are skipped whole.
    """
    _ensure(spark, table, GOOD, "dt")
    _ensure(spark, rejected, REJECTED, "load")
    counts = Observation("archive lines")
    lines = typed_lines(staged_members(files, fail_on_error))
    lines = lines.observe(counts, F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("rejected"))
    with staging_dir(spark, "archive-lines") as folder:
        with unsorted_writes(spark):
            lines.write.partitionBy("good").parquet(folder)
        parted = spark.read.schema(lines.schema).parquet(folder)
        good = parted.where("good")
        days = [r.dt for r in good.select("dt").distinct().collect()]
        overwrite_staged_partitions(spark, table, good, "parquet", stage=False)
        overwrite_partition(spark, rejected, parted.where("NOT good"), {"load": load}, "parquet")
    found = counts.get
    rows = spark.table(table).where(F.col("dt").isin(days)).select("dt", "file_name_", "join_key_", "event_id", "cnt", "note")
    return ArchiveLoad(rows, found["good"], found["rejected"])
