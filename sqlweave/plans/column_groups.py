"""Reusable, nestable column lists.

A group expands to its own columns, then each included group's expansion in
order; a column already present is not repeated. Cycles, unknown groups and
two different definitions under one name raise. Order matters because
unions stack by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnGroup:
    name: str
    columns: tuple[str, ...]
    include: tuple[str, ...] = ()


@dataclass
class ColumnGroups:
    groups: dict[str, ColumnGroup] = field(default_factory=dict)

    def define(self, name: str, columns: list[str], include: list[str] | None = None) -> "ColumnGroups":
        group = ColumnGroup(name, tuple(c.strip() for c in columns), tuple(include or ()))
        known = self.groups.get(name)
        if known is not None and known != group:
            raise ValueError(f"column group {name!r} defined twice differently")
        self.groups[name] = group
        return self

    def merge(self, other: "ColumnGroups") -> "ColumnGroups":
        for group in other.groups.values():
            self.define(group.name, list(group.columns), list(group.include))
        return self

    def expand(self, name: str) -> list[str]:
        out: list[str] = []
        self._expand(name, [], out)
        return out

    def _expand(self, name: str, path: list[str], out: list[str]) -> None:
        if name in path:
            raise ValueError(f"column group cycle: {' -> '.join(path + [name])}")
        if name not in self.groups:
            raise KeyError(f"unknown column group {name!r}")
        group = self.groups[name]
        for column in group.columns:
            if column not in out:
                out.append(column)
        for inner in group.include:
            self._expand(inner, path + [name], out)

    def expand_all(self) -> dict[str, list[str]]:
        return {name: self.expand(name) for name in self.groups}


def select_group(df: DataFrame, groups: ColumnGroups, name: str) -> DataFrame:
    """Project ``df`` onto the expansion of group ``name``."""
    return df.select(*groups.expand(name))
