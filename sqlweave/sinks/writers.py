"""Batch writers: views, console previews, files, delimited text and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "orc"
TAB = "\t"


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` to SQL under ``name``, replacing any earlier dataset of that name.

    Publishing copies nothing; the view is the DataFrame's plan.
    """
    df.createOrReplaceTempView(name)
    return df


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows with every value in full."""
    df.show(n, truncate=False)


def _maybe_repartition(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions) if partitions else df


def file_sink(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partitions: int | None = None,
    partition_by: list[str] | None = None,
    **options,
) -> None:
    """Overwrite ``path`` with ``df`` in any Spark format (ORC by default).

    Files are repartitioned only when ``partitions`` is given; the rows are
    the same either way.
    """
    writer = _maybe_repartition(df, partitions).write.mode("overwrite").format(fmt or DEFAULT_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.save(path)


def delimited_line(columns: list[str], separator: str = TAB) -> Column:
    """Join columns as their plain string form; NULL becomes an empty field."""
    return F.concat_ws(
        separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    ).alias("value")


def delimited_text_sink(
    df: DataFrame, path: str, separator: str = TAB, partitions: int | None = None
) -> None:
    """Overwrite ``path`` with one separator-joined line per row, NULL as an empty field."""
    lines = df.select(delimited_line(df.columns, separator))
    _maybe_repartition(lines, partitions).write.mode("overwrite").text(path)


def table_sink(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    fmt: str = DEFAULT_FORMAT,
    path: str | None = None,
    staging_path: str | None = None,
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or overwrite catalog table ``table`` with the rows of ``df``.

    When the table exists, rows are inserted by column name, so a target with
    the same columns in another order receives each value in its own column.
    With ``staging_path`` the rows are first written there and the table is
    loaded from the staged files, so a failed write never leaves a half table.
    ``path`` makes a new table external, stored at that location, and
    ``partition_by`` parts it by columns.
    """
    rows = _maybe_repartition(df, partitions)
    if staging_path:
        rows.write.mode("overwrite").format(fmt or DEFAULT_FORMAT).save(staging_path)
        rows = spark.read.format(fmt or DEFAULT_FORMAT).load(staging_path)
    if spark.catalog.tableExists(table):
        target_columns = spark.table(table).columns
        missing = set(target_columns) ^ set(rows.columns)
        if missing:
            raise ValueError(f"columns of {table} and the rows differ: {sorted(missing)}")
        rows.select(*target_columns).write.insertInto(table, overwrite=True)
    else:
        writer = rows.write.format(fmt or DEFAULT_FORMAT)
        if path:
            writer = writer.option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
    return spark.table(table)
