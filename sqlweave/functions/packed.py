"""Delimiter-packed string fields of the click log.

``page_param`` looks like ``prefix:f1_f2_...`` and ``event_param`` like
``n1_n2_...``. All helpers are built-in column expressions, so they run
inside whole-stage code generation and push no Python into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allow list of search-click events, deny list of junk page values and the
# page prefix that the search-click reports count.
SEARCH_EVENTS = ("SearchList_ItemClick", "Searchlist_ItemClick", "SearchList_AddToCart")
JUNK_PAGES = ("search:0000_0000_none_0",)
SEARCH_PREFIX = "search"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parts(c: str | Column, delimiter: str) -> Column:
    """All parts of a string split on a literal delimiter, empty ones kept."""
    return F.split(_col(c), _regex_literal(delimiter), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def part(c: str | Column, delimiter: str, index: int) -> Column:
    """Part ``index`` (0-based); NULL when there are fewer parts, never an error."""
    return F.get(parts(c, delimiter), index)


def part_count(c: str | Column, delimiter: str) -> Column:
    """Number of parts, empty ones counted; NULL for NULL input."""
    return F.when(_col(c).isNotNull(), F.size(parts(c, delimiter)))


def before_first(c: str | Column, delimiter: str) -> Column:
    """The part before the first delimiter, or the whole value if none."""
    return F.substring_index(_col(c), delimiter, 1)


def well_formed_click(
    event_id: str | Column = "event_id",
    page_param: str | Column = "page_param",
    event_param: str | Column = "event_param",
    events: Iterable[str] = SEARCH_EVENTS,
    deny: Iterable[str] = JUNK_PAGES,
    prefix: str = SEARCH_PREFIX,
    min_page_parts: int = 4,
    min_event_parts: int = 5,
) -> Column:
    """Predicate for clicks whose event is allowed and whose packed fields are well formed.

    The event is in the allow list; the page is not denied, contains ``:``
    and starts with ``prefix`` before its first ``:``; the page has at least
    ``min_page_parts`` ``_`` parts and the event parameter at least
    ``min_event_parts`` with a non-empty first one. A NULL in any of the
    three columns makes the predicate NULL, which a filter drops. It is a
    plain conjunction so that the event allow list, the deny list and the
    ``:`` test are pushed down to the file scan.
    """
    page = _col(page_param)
    ev = _col(event_param)
    cond = (
        _col(event_id).isin(list(events))
        & ~page.isin(list(deny))
        & F.contains(page, F.lit(":"))
        & (before_first(page, ":") == F.lit(prefix))
        & (F.size(parts(page, "_")) >= min_page_parts)
        & (F.size(parts(ev, "_")) >= min_event_parts)
        & (F.length(part(ev, "_", 0)) > 0)
    )
    return cond
