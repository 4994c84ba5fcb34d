"""SQL and path templates with ``${name}`` variables.

Each ``${name}`` is replaced once by its value, literally: ``$`` and ``\\``
in values carry no meaning and whitespace is left as written. An unknown
name raises before anything runs. ``${COLUMN_GROUP.id}`` expands to the
comma-separated columns of a column group.

Templates are for trusted text such as table names and dates; bind untrusted
values through ``spark.sql(query, args=...)`` instead.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

VARIABLE = re.compile(r"\$\{([^{}]*)\}")
GROUP_PREFIX = "COLUMN_GROUP."


class UnresolvedVariable(KeyError):
    """A template names a variable that has no value."""


def variables_in(template: str) -> list[str]:
    """Names of the variables a template uses, in order of first use."""
    seen: list[str] = []
    for name in VARIABLE.findall(template):
        if name not in seen:
            seen.append(name)
    return seen


def fill_template(
    template: str,
    variables: Mapping[str, str],
    column_groups: Mapping[str, list[str]] | None = None,
) -> str:
    """Replace every ``${name}`` in one pass; names without a value, or with None, raise."""
    groups = column_groups or {}
    missing = []
    for name in variables_in(template):
        if name.startswith(GROUP_PREFIX):
            if name[len(GROUP_PREFIX):] not in groups:
                missing.append(name)
        elif variables.get(name) is None:
            missing.append(name)
    if missing:
        raise UnresolvedVariable(f"no value for {', '.join(missing)} in: {template}")

    def value(match: re.Match) -> str:
        name = match.group(1)
        if name.startswith(GROUP_PREFIX):
            return ", ".join(groups[name[len(GROUP_PREFIX):]])
        return str(variables[name])

    return VARIABLE.sub(value, template)


def run_sql(spark: SparkSession, query: str, args: Mapping | None = None) -> DataFrame:
    """Run already-filled SQL without Spark's own ``${...}`` substitution.

    Spark would otherwise expand ``${x}`` again and turn unknown names into
    empty strings, so a filled-in value containing ``${`` would change.
    Analysis is eager, so the setting is only needed during the call.
    """
    key = "spark.sql.variable.substitute"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return spark.sql(query, args=dict(args)) if args else spark.sql(query)
    finally:
        spark.conf.set(key, previous)


def run_template(
    spark: SparkSession,
    template: str,
    variables: Mapping[str, str],
    column_groups: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Fill a SQL template and run it; unresolved variables raise before running."""
    return run_sql(spark, fill_template(template, variables, column_groups))
