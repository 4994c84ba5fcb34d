"""File readers: any Spark format, delimited text, plain lines and JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "orc"
TAB = "\t"


def file_scan(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema=None, **options) -> DataFrame:
    """Read ``path`` in any Spark format (ORC by default)."""
    reader = spark.read.format(fmt or DEFAULT_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def parse_names(names: str | list[str]) -> list[str]:
    """Column names from ``"a, b, c"`` or a list, trimmed."""
    parts = names.split(",") if isinstance(names, str) else list(names)
    out = [p.strip() for p in parts]
    if not out or any(not p for p in out):
        raise ValueError(f"bad column name list: {names!r}")
    return out


def split_fields(lines: DataFrame, names: str | list[str], separator: str = TAB, column: str = "value") -> DataFrame:
    """Split each line on a regex separator into one string column per name.

    Field i goes to name i. A missing field is NULL, an empty field is ``''``
    and fields past the last name are dropped. Nothing is trimmed, so CR, LF
    and spaces inside fields stay. No header, no quoting.
    """
    cols = parse_names(names)
    parts = F.split(F.col(column), separator, -1)
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(cols)])


def text_lines_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line; lines end at LF, CR or CRLF, terminators removed."""
    return spark.read.text(path)


def delimited_text_scan(
    spark: SparkSession, path: str, names: str | list[str], separator: str = TAB
) -> DataFrame:
    """Read delimited text lines into named string columns."""
    return split_fields(text_lines_scan(spark, path), names, separator)


KEY_VALUE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)


def json_scan(spark: SparkSession, path: str, schema: T.StructType = KEY_VALUE_SCHEMA) -> DataFrame:
    """Read JSON lines with a declared schema; missing fields are NULL, others ignored."""
    return spark.read.schema(schema).json(path)


def lines_of(content: Column) -> Column:
    """Split text on LF into lines; a final LF adds no line, empty text gives none."""
    parts = F.split(content, "\n", -1)
    n = F.size(parts)
    keep = F.when(F.element_at(parts, -1) == F.lit(""), n - 1).otherwise(n)
    return F.slice(parts, 1, keep)
