"""Text cleaning and tab tokenizing as built-in column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_replacement(text: str) -> str:
    """Escape a literal replacement for Java's regex replace."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def replace_blanks(c: str | Column, replacement: str = " ", collapse: bool = False) -> Column:
    """Replace each tab, CR and LF, then each run of 2+ spaces, by ``replacement``; then trim.

    Single spaces stay and only U+0020 is trimmed. The replacement is literal
    text. With ``collapse`` each run of consecutive replacements becomes one.
    """
    rep = _java_replacement(replacement)
    out = F.regexp_replace(_col(c), "[\t\r\n]", rep)
    out = F.regexp_replace(out, " {2,}", rep)
    out = F.trim(out)
    if collapse and replacement:
        out = F.regexp_replace(out, f"(?:{re.escape(replacement)}){{2,}}", rep)
    return out


def remove_blanks(c: str | Column) -> Column:
    """``replace_blanks`` with an empty replacement."""
    return replace_blanks(c, "")


def tab_tokens(c: str | Column, separator: str = "\t") -> Column:
    """Tokens of a line split on every separator, trailing empty tokens dropped.

    Leading and inner empty tokens stay; an empty line gives one empty token
    and a line of separators only gives none.
    """
    line = _col(c)
    pieces = F.split(line, separator, -1)
    non_empty_from_end = F.array_position(F.reverse(F.transform(pieces, lambda x: x != F.lit(""))), True)
    keep = F.when(non_empty_from_end > 0, F.size(pieces) - non_empty_from_end + 1).otherwise(0)
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(F.slice(pieces, 1, keep))
