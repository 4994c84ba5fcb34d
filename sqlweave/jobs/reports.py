"""Declared-table reports over clicks and flagged keys.

``click_definitions`` is a shared set of table and column-group
definitions; several jobs import it and build on it, and including it twice
is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlweave.jobs.clicks import clicks
from sqlweave.jobs.flags import flagged
from sqlweave.plans.declared import DeclaredRun, Definitions, StepContext, output
from sqlweave.session import work_dir

# The range of days read unless a run names its own: all of them.
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"

# Flagged clicks per day and device: every click row, and those whose key is listed that day.
FLAGGED_CLICKS_BY_DEVICE = """
SELECT c.dt, c.device, count(*) AS clicks, count(f.join_key_) AS flagged_clicks
FROM click_log c
LEFT JOIN (SELECT DISTINCT dt, join_key_ FROM flagged_keys) f
  ON c.dt = f.dt AND c.join_key_ = f.join_key_
GROUP BY c.dt, c.device
"""


def click_definitions(spark: SparkSession, root: str) -> Definitions:
    """Shared definitions: the two inputs, a day range of clicks and the day/key column group."""
    defs = Definitions()
    defs.frame("click_log", clicks(spark, root))
    defs.frame("flagged_keys", flagged(spark, root))
    defs.variable("first_day", FIRST_DAY)
    defs.variable("last_day", LAST_DAY)
    defs.column_group("day_key", ["dt", "join_key_"])
    defs.sql(
        "clicks_in_range",
        "SELECT ${COLUMN_GROUP.day_key}, device FROM click_log "
        "WHERE dt BETWEEN '${first_day}' AND '${last_day}'",
        inputs="click_log",
    )
    defs.sql(
        "flagged_in_range",
        "SELECT ${COLUMN_GROUP.day_key} FROM flagged_keys WHERE dt BETWEEN '${first_day}' AND '${last_day}'",
        inputs="flagged_keys",
    )
    return defs


def sql_table(spark: SparkSession, root: str) -> DataFrame:
    """A table derived with user SQL from two named tables."""
    defs = Definitions()
    defs.frame("click_log", clicks(spark, root))
    defs.frame("flagged_keys", flagged(spark, root))
    defs.sql("flagged_by_device", FLAGGED_CLICKS_BY_DEVICE, inputs="click_log, flagged_keys")
    return DeclaredRun(spark, defs).run([output("flagged_by_device", to="view")])["flagged_by_device"]


# Keys per day over the union of click and flagged (day, key) pairs.
KEYS_PER_DAY = (
    "SELECT dt, count(*) AS n_rows, count(DISTINCT join_key_) AS n_keys FROM day_keys GROUP BY dt"
)


def declared_tables_run(
    spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """A declared run with variables, a column group, a union and two outputs.

    ``keys_per_day`` stacks the clicks' and the flagged keys' (dt, join_key_)
    pairs as the union ``day_keys`` and counts them per day. Two outputs read
    it (an ORC folder and a view), so it is computed once.
    """
    defs = Definitions().include(click_definitions(spark, root))
    defs.sql("clicks_keys", "SELECT ${COLUMN_GROUP.day_key} FROM clicks_in_range", inputs="clicks_in_range")
    defs.sql("keys_per_day", KEYS_PER_DAY, inputs="clicks_keys, flagged_in_range", union="day_keys")
    run = DeclaredRun(spark, defs, {"first_day": first_day, "last_day": last_day}, share="checkpoint")
    outputs = [
        output("keys_files", "keys_per_day", to="files", path=work_dir(spark, "keys-per-day"), fmt="orc"),
        output("keys_view", "keys_per_day", to="view"),
    ]
    return run.run(outputs)["keys_view"]


def shared_table_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Two imports of the shared definitions plus a table of this job's own."""
    shared = click_definitions(spark, root)
    defs = Definitions().include(shared).include(shared)
    defs.sql(
        "device_keys",
        "SELECT dt, device, count(DISTINCT join_key_) AS n_keys FROM clicks_in_range GROUP BY dt, device",
        inputs="clicks_in_range",
    )
    return DeclaredRun(spark, defs).run([output("device_keys", to="view")])["device_keys"]


def first_seen(ctx: StepContext) -> DataFrame:
    """Per key: first day seen across the union of inputs, and its rows there."""
    rows = ctx.input()
    return rows.where(F.col("join_key_").isNotNull()).groupBy("join_key_").agg(
        F.min("dt").alias("first_dt"), F.count(F.lit(1)).alias("n_rows")
    )


def custom_transform(spark: SparkSession, root: str) -> DataFrame:
    """A table built by user code from the union of its declared inputs."""
    defs = Definitions().include(click_definitions(spark, root))
    defs.sql("clicks_keys", "SELECT ${COLUMN_GROUP.day_key} FROM clicks_in_range", inputs="clicks_in_range")
    defs.transform("key_first_seen", first_seen, inputs="clicks_keys, flagged_in_range", union="all_day_keys")
    return DeclaredRun(spark, defs).run([output("key_first_seen", to="view")])["key_first_seen"]
