"""Jobs over campaign spend lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlweave.functions.aggregates import sum_product_macro
from sqlweave.plans.declared import DeclaredRun, Definitions, output
from sqlweave.session import work_dir
from sqlweave.sinks.writers import file_sink
from sqlweave.sources.files import file_scan
from sqlweave.sources.tables import read_table


def spend_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spend_lines")


def spend_total(price: str = "price", qty: str = "qty"):
    """Sum of price * qty in 64-bit integers; NULL pairs add nothing; 0 when none."""
    product = F.col(price).cast("long") * F.col(qty).cast("long")
    return F.coalesce(F.sum(product), F.lit(0).cast("long"))


def sum_product_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Total spend per campaign through the named aggregate ``sum_product`` called from SQL."""
    defs = Definitions()
    defs.frame("spend_lines", spend_lines(spark, root))
    defs.sql(
        "campaign_totals",
        "SELECT campaign_id, sum_product(price, qty) AS total FROM spend_lines GROUP BY campaign_id",
        inputs="spend_lines",
    )
    run = DeclaredRun(spark, defs, aggregates={"sum_product": sum_product_macro()})
    return run.run([output("campaign_totals", to="view")])["campaign_totals"]


def daily_campaign_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend and line count per campaign and day."""
    return spend_lines(spark, root).groupBy("campaign_id", "dt").agg(
        spend_total().alias("total"), F.count(F.lit(1)).alias("n_lines")
    )


def file_roundtrip(
    spark: SparkSession,
    root: str,
    fmt: str = "orc",
    path: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write the spend lines to a path (overwriting it) and read them back in the same format."""
    target = path or work_dir(spark, f"spend-{fmt}")
    file_sink(spend_lines(spark, root), target, fmt, partitions)
    return file_scan(spark, target, fmt)
