"""Catalog and table-folder readers.

A *table folder* holds one ``<name>.parquet`` per table. Readers stay lazy:
filters and projections written after them reach the Parquet scan as
``PushedFilters`` / ``ReadSchema`` (or ``PartitionFilters`` when the table is
partitioned on disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Read each named table from ``root`` and publish it as a temp view."""
    frames = {}
    for name in names:
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name; an unknown name raises."""
    return spark.table(name)


def catalog_sql_source(spark: SparkSession, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over catalog tables and publish the result under ``name``.

    Bind run values through ``args`` (``:date`` markers) so they stay typed
    literals; a literal comparison on a partition column is pruned to that
    partition by the planner.
    """
    df = spark.sql(sql, args=args) if args else spark.sql(sql)
    df.createOrReplaceTempView(name)
    return df
