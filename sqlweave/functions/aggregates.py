"""Named aggregates callable from SQL.

Spark SQL functions cannot contain aggregates and pandas aggregates cannot
share a query with built-in ones, and neither merges partial results. A
named aggregate here is therefore a *macro*: ``name(arg, ...)`` in SQL is
replaced by an expression over Spark's built-in, mergeable aggregates
before the query runs, so partial and final aggregation agree and the
expression stays inside generated code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class AggregateMacro:
    """``expand(args)`` turns the SQL text of the arguments into an aggregate expression."""

    name: str
    arity: int
    expand: Callable[[list[str]], str]


def _split_args(text: str) -> list[str]:
    args, depth, quote, start = [], 0, None, 0
    i = 0
    while i < len(text):
        ch = text[i]
        if quote:
            if ch == "\\":
                i += 1
            elif ch == quote:
                quote = None
        elif ch in "'\"`":
            quote = ch
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            args.append(text[start:i].strip())
            start = i + 1
        i += 1
    args.append(text[start:].strip())
    return [a for a in args if a]


def _closing(sql: str, open_at: int) -> int:
    depth, quote, i = 0, None, open_at
    while i < len(sql):
        ch = sql[i]
        if quote:
            if ch == "\\":
                i += 1
            elif ch == quote:
                quote = None
        elif ch in "'\"`":
            quote = ch
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                return i
        i += 1
    raise ValueError(f"unbalanced parentheses in: {sql}")


def expand_aggregates(sql: str, macros: Mapping[str, AggregateMacro]) -> str:
    """Replace each call of a named aggregate by its built-in expression.

    Calls inside quoted strings or identifiers are left alone; comments are dropped.
    """
    if not macros:
        return sql
    sql = _without_comments(sql)
    pattern = re.compile(r"\b(" + "|".join(re.escape(n) for n in macros) + r")\s*\(", re.IGNORECASE)
    lookup = {n.lower(): m for n, m in macros.items()}
    out, pos, i, quote = [], 0, 0, None
    while i < len(sql):
        ch = sql[i]
        if quote:
            if ch == "\\":
                i += 1
            elif ch == quote:
                quote = None
            i += 1
            continue
        if ch in "'\"`":
            quote = ch
            i += 1
            continue
        match = pattern.match(sql, i)
        if not match or (i > 0 and (sql[i - 1].isalnum() or sql[i - 1] == "_")):
            i += 1
            continue
        macro = lookup[match.group(1).lower()]
        open_at = match.end() - 1
        close = _closing(sql, open_at)
        args = [expand_aggregates(a, macros) for a in _split_args(sql[open_at + 1 : close])]
        if len(args) != macro.arity:
            raise ValueError(f"{macro.name} takes {macro.arity} arguments, got {len(args)}")
        out.append(sql[pos:i])
        out.append("(" + macro.expand(args) + ")")
        pos = i = close + 1
    out.append(sql[pos:])
    return "".join(out)


def sum_product_macro(name: str = "sum_product") -> AggregateMacro:
    """``sum_product(a, b)``: sum of a * b in 64-bit integers, NULL pairs skipped, 0 for none."""
    return AggregateMacro(
        name, 2, lambda a: f"coalesce(sum(CAST({a[0]} AS BIGINT) * CAST({a[1]} AS BIGINT)), 0L)"
    )


# Quoted text, then comments; hints such as /*+ BROADCAST(t) */ are neither.
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COMMENT = re.compile(rf"({_QUOTED})|--[^\n]*|/\*(?!\+).*?\*/", re.DOTALL)


def _without_comments(sql: str) -> str:
    return _COMMENT.sub(lambda m: m[1] or " ", sql)


def map_agg_macro(name: str = "map_agg") -> AggregateMacro:
    """``map_agg(name, value)``: a map of a group's names and values; rows with a NULL name add nothing.

    Names must be distinct in each group, so that only one entry per name is
    gathered however many rows it came from. Merging maps therefore takes two
    tables: the best value per group and name, then this aggregate.
    """
    return AggregateMacro(
        name, 2, lambda a: f"map_from_entries(collect_list(CASE WHEN {a[0]} IS NOT NULL THEN struct({a[0]}, {a[1]}) END))"
    )


#: Named aggregates that every query knows.
BUILT_IN = {"map_agg": map_agg_macro()}


def run_with_aggregates(spark, sql: str, macros: Mapping[str, AggregateMacro] | None = None) -> DataFrame:
    """Expand named aggregates in ``sql``, the built-in ones included, and run it."""
    from sqlweave.plans.templates import run_sql

    return run_sql(spark, expand_aggregates(sql, {**BUILT_IN, **(macros or {})}))
