"""Declared tables: named sources, SQL steps, transforms, unions and outputs.

A user declares tables once (``Definitions``), possibly importing shared
definitions from other modules, then runs a set of outputs
(``DeclaredRun``). Only the tables the outputs need are built. Every
table is a lazy DataFrame published as a temp view under its name, so later
SQL can refer to it; Spark's lineage is the dependency graph.

Before any output is written the run checks everything: unknown inputs,
cycles, unresolved variables and SQL that does not analyze raise with the
table name and the final SQL. A table read by two or more consumers is
persisted once and released after the last output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sqlweave.functions.aggregates import BUILT_IN, AggregateMacro, expand_aggregates
from sqlweave.plans.column_groups import ColumnGroups
from sqlweave.plans.templates import fill_template, run_sql
from sqlweave.session import cut_lineage
from sqlweave.sinks import writers
from sqlweave.sources import files

Transform = Callable[["StepContext"], DataFrame]
OUTPUT_KINDS = ("console", "files", "text", "table", "view")


class DeclarationError(ValueError):
    """A declared table set is inconsistent: unknown input, cycle or clash."""


@dataclass(frozen=True)
class Table:
    """One named table. ``kind`` is sql, files, text, catalog or frame."""

    name: str
    kind: str
    sql: str | None = None
    inputs: tuple[str, ...] = ()
    union: str | None = None
    transform: Transform | None = None
    null_fill: str | None = None
    path: str | None = None
    fmt: str | None = None
    separator: str = "\t"
    names: str | None = None
    frame: DataFrame | None = field(default=None, compare=False)


@dataclass(frozen=True)
class Output:
    """A result: ``to`` is console, files, text, table or view.

    A table with a ``staging_path`` is loaded from files written there first.
    """

    name: str
    table: str
    to: str = "console"
    show: int = 20
    path: str | None = None
    fmt: str | None = None
    separator: str = "\t"
    partitions: int | None = None
    target: str | None = None
    staging_path: str | None = None


@dataclass
class StepContext:
    """What a transform receives: its inputs, their union and the run variables."""

    spark: SparkSession
    table: str
    inputs: dict[str, DataFrame]
    union: DataFrame | None
    variables: Mapping[str, str]

    def input(self, name: str | None = None) -> DataFrame:
        """The union when declared, else the named (or only) input."""
        if name is None:
            if self.union is not None:
                return self.union
            if len(self.inputs) != 1:
                raise DeclarationError(f"{self.table}: name one of {list(self.inputs)}")
            return next(iter(self.inputs.values()))
        return self.inputs[name]


def _names(value: str | list[str] | tuple[str, ...] | None) -> tuple[str, ...]:
    if value is None:
        return ()
    if isinstance(value, str):
        return tuple(p.strip() for p in value.split(",") if p.strip())
    return tuple(value)


class Definitions:
    """A set of table and column-group definitions that jobs can share.

    Including the same definition twice is fine; two different definitions
    under one name raise.
    """

    def __init__(self) -> None:
        self.tables: dict[str, Table] = {}
        self.groups = ColumnGroups()
        self.defaults: dict[str, str] = {}

    def _add(self, table: Table) -> "Definitions":
        known = self.tables.get(table.name)
        if known is not None and known != table:
            raise DeclarationError(f"table {table.name!r} defined twice differently")
        self.tables[table.name] = table
        return self

    def sql(self, name: str, sql: str, inputs=None, union: str | None = None, null_fill: str | None = None):
        """A table derived with SQL over its inputs (or their union)."""
        return self._add(Table(name, "sql", sql=sql, inputs=_names(inputs), union=union, null_fill=null_fill))

    def catalog(self, name: str, sql: str, null_fill: str | None = None):
        """A table named for the result of SQL over catalog tables."""
        return self._add(Table(name, "catalog", sql=sql, null_fill=null_fill))

    def files(self, name: str, path: str, fmt: str = "orc", null_fill: str | None = None):
        """A table read from files in any Spark format (ORC by default)."""
        return self._add(Table(name, "files", path=path, fmt=fmt, null_fill=null_fill))

    def text(self, name: str, path: str, names: str, separator: str = "\t", null_fill: str | None = None):
        """A table of named string columns split from text lines."""
        return self._add(
            Table(name, "text", path=path, names=names, separator=separator, null_fill=null_fill)
        )

    def frame(self, name: str, df: DataFrame, null_fill: str | None = None):
        """A table given directly as a DataFrame."""
        return self._add(Table(name, "frame", frame=df, null_fill=null_fill))

    def transform(self, name: str, fn: Transform, inputs=None, union: str | None = None, null_fill=None):
        """A table built by user code from its inputs (or their union)."""
        return self._add(
            Table(name, "transform", transform=fn, inputs=_names(inputs), union=union, null_fill=null_fill)
        )

    def column_group(self, name: str, columns, include=None):
        """A reusable column list, usable in SQL as ``${COLUMN_GROUP.name}``."""
        self.groups.define(name, list(_names(columns)), list(_names(include)))
        return self

    def variable(self, name: str, default: str):
        """A declared variable with a default; run values override it."""
        if name in self.defaults and self.defaults[name] != default:
            raise DeclarationError(f"variable {name!r} declared twice differently")
        self.defaults[name] = default
        return self

    def include(self, other: "Definitions") -> "Definitions":
        """Import another set of definitions."""
        for table in other.tables.values():
            self._add(table)
        self.groups.merge(other.groups)
        for name, default in other.defaults.items():
            self.variable(name, default)
        return self


class DeclaredRun:
    """Run outputs over a ``Definitions`` set with run variables."""

    def __init__(
        self,
        spark: SparkSession,
        definitions: Definitions,
        variables: Mapping[str, str] | None = None,
        functions: Mapping[str, Callable] | None = None,
        share: bool | str = True,
        aggregates: Mapping[str, AggregateMacro] | None = None,
    ) -> None:
        """``share``: True (or ``"persist"``) caches tables read by two or more
        consumers on the executors; ``"checkpoint"`` writes them once to the
        shared checkpoint folder instead, so losing an executor never sends
        Spark back to the sources; False computes them per consumer.
        """
        self.spark = spark
        self.defs = definitions
        self.variables = {**definitions.defaults, **(variables or {})}
        self.functions = dict(functions or {})
        self.aggregates = dict(aggregates or {})
        self.share = share
        self.frames: dict[str, DataFrame] = {}
        self.persisted: list[str] = []
        self.final_sql: dict[str, str] = {}
        self.hidden: dict[str, DataFrame | None] = {}

    # -- planning -------------------------------------------------------
    def _parents(self, table: Table) -> tuple[str, ...]:
        return table.inputs

    def needed(self, roots: list[str]) -> list[str]:
        """Tables the roots need, inputs first. Unknown names and cycles raise."""
        order: list[str] = []
        state: dict[str, int] = {}

        def visit(name: str, path: list[str]) -> None:
            if name not in self.defs.tables:
                where = f" (input of {path[-1]})" if path else ""
                raise DeclarationError(f"unknown table {name!r}{where}")
            mark = state.get(name)
            if mark == 2:
                return
            if mark == 1:
                raise DeclarationError(f"table cycle: {' -> '.join(path + [name])}")
            state[name] = 1
            for parent in self._parents(self.defs.tables[name]):
                visit(parent, path + [name])
            state[name] = 2
            order.append(name)

        for root in roots:
            visit(root, [])
        return order

    def consumers(self, order: list[str], outputs: list[Output]) -> dict[str, int]:
        """Direct consumers of each table: tables that read it, plus outputs."""
        counts = dict.fromkeys(order, 0)
        for name in order:
            for parent in set(self.defs.tables[name].inputs):
                counts[parent] += 1
        for out in outputs:
            counts[out.table] += 1
        return counts

    def _fill(self, text: str) -> str:
        return fill_template(text, self.variables, self.defs.groups.expand_all())

    def check(self, outputs: list[Output]) -> list[str]:
        """Validate the declaration for these outputs; return the build order."""
        order = self.needed([o.table for o in outputs])
        for name in order:
            table = self.defs.tables[name]
            for text in (table.sql, table.path):
                if text:
                    self._fill(text)
        for out in outputs:
            if out.to not in OUTPUT_KINDS:
                raise DeclarationError(f"unknown output kind {out.to!r}")
            if out.staging_path:
                self._fill(out.staging_path)
            if out.path:
                self._fill(out.path)
            elif out.to in ("files", "text"):
                raise DeclarationError(f"output {out.name!r} needs a path")
        return order

    # -- building -------------------------------------------------------
    def register_functions(self) -> None:
        """Register user functions before any table SQL runs.

        A value is either a Python or pandas UDF (registered with
        ``spark.udf.register``) or a string holding a SQL expression body
        ``(args) RETURNS type RETURN expr`` for a SQL function, which stays
        inside generated code.
        """
        for name, fn in self.functions.items():
            if isinstance(fn, str):
                self.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{fn}")
            else:
                self.spark.udf.register(name, fn)

    def _build(self, table: Table) -> DataFrame:
        spark = self.spark
        if table.kind == "frame":
            return table.frame
        if table.kind == "files":
            return files.file_scan(spark, self._fill(table.path), table.fmt)
        if table.kind == "text":
            return files.delimited_text_scan(spark, self._fill(table.path), table.names, table.separator)
        inputs = {n: self.frames[n] for n in table.inputs}
        union = None
        if table.union:
            union = reduce(DataFrame.union, [inputs[n] for n in table.inputs])
            self._publish(table.union, union)
        if table.kind == "transform":
            ctx = StepContext(spark, table.name, inputs, union, dict(self.variables))
            return table.transform(ctx)
        query = expand_aggregates(self._fill(table.sql), {**BUILT_IN, **self.aggregates})
        self.final_sql[table.name] = query
        try:
            return run_sql(spark, query)
        except AnalysisException as exc:
            raise DeclarationError(f"table {table.name!r} does not analyze: {exc}\nSQL: {query}") from exc

    def build(self, outputs: list[Output], cache: bool = True) -> dict[str, DataFrame]:
        """Build the tables that the outputs need. ``release`` ends their caching and views."""
        order = self.check(outputs)
        try:
            self._build_all(order, outputs, cache)
        except Exception:
            self.release()
            raise
        return self.frames

    def _build_all(self, order: list[str], outputs: list[Output], cache: bool) -> None:
        self.register_functions()
        counts = self.consumers(order, outputs)
        for name in order:
            table = self.defs.tables[name]
            df = self._build(table)
            if table.null_fill is not None:
                df = df.na.fill(table.null_fill)
            if cache and self.share and counts[name] > 1:
                if self.share == "checkpoint":
                    df = cut_lineage(df)
                else:
                    df = df.persist()
                    self.frames[name] = df
                    self.persisted.append(name)
            self._publish(name, df)
            self.frames[name] = df

    def _publish(self, name: str, df: DataFrame) -> None:
        """Make a table known to later SQL of this run, remembering the caller's view of that name."""
        catalog = self.spark.catalog
        if name not in self.hidden:
            taken = catalog.tableExists(name) and catalog.getTable(name).isTemporary
            self.hidden[name] = self.spark.table(name) if taken else None
        df.createOrReplaceTempView(name)

    def release(self) -> None:
        """End caching, drop the run's own views and bring back those they replaced."""
        for name in self.persisted:
            self.frames[name].unpersist()
        self.persisted.clear()
        for name, former in self.hidden.items():
            self.spark.catalog.dropTempView(name)
            if former is not None:
                former.createOrReplaceTempView(name)
        self.hidden.clear()

    # -- running --------------------------------------------------------
    def write(self, out: Output) -> DataFrame:
        df = self.frames[out.table]
        if out.to == "console":
            writers.preview(df, out.show)
        elif out.to == "files":
            writers.file_sink(df, self._fill(out.path), out.fmt or "orc", out.partitions)
        elif out.to == "text":
            writers.delimited_text_sink(df, self._fill(out.path), out.separator, out.partitions)
        elif out.to == "table":
            location = self._fill(out.path) if out.path else None
            staging = self._fill(out.staging_path) if out.staging_path else None
            writers.table_sink(self.spark, df, out.target or out.name, out.fmt or "orc",
                               path=location, staging_path=staging, partitions=out.partitions)
        elif out.to == "view":
            writers.register_view(df, out.name)
            self.hidden.pop(out.name, None)  # published on purpose, so it stays
        return df

    def run(self, outputs: list[Output], dry_run: bool = False) -> dict[str, DataFrame]:
        """Build the tables the outputs need, then write each output in order.

        A dry run resolves and analyzes every table and writes nothing.
        Shared tables are released after the last output.
        """
        self.build(outputs, cache=not dry_run)
        if dry_run:
            self.release()
            return {o.name: self.frames[o.table] for o in outputs}
        try:
            for out in outputs:
                self.write(out)
        finally:
            self.release()
        return {o.name: self.frames[o.table] for o in outputs}


def output(name: str, table: str | None = None, **kwargs) -> Output:
    """Shorthand for an ``Output`` that reads table ``table`` (default: ``name``)."""
    return Output(name=name, table=table or name, **kwargs)

