"""Bring chat records of different layouts into one text format with a loss mask.

A record's layout is known by its fingerprint, a hash of its nested field
paths, which picks a declared mapping to turns. Turns are then written between
control strings; the same strings inside a message are escaped so that the
formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """Field paths of a record and the SQL that turns it into an array of (role, text).

    With ``order``, each row is one turn: rows are gathered by conversation
    and sorted by that column.
    """

    paths: tuple[str, ...]
    turns: str
    order: str | None = None


_ROLES = "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"
_PAIR = "array(named_struct('role', 'user', 'text', {0}), named_struct('role', 'assistant', 'text', {1}))"

LAYOUTS = (
    Layout(("role", "text", "turn"), "array(named_struct('role', role, 'text', text))", order="turn"),
    Layout(
        ("messages[].content", "messages[].role"),
        "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ),
    Layout(
        ("conversations[].from", "conversations[].value"),
        f"transform(conversations, m -> named_struct('role', {_ROLES}, 'text', m.value))",
    ),
    Layout(
        ("input", "instruction", "output"),
        _PAIR.format("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output"),
    ),
    Layout(("instruction", "output"), _PAIR.format("instruction", "output")),
    Layout(("completion", "prompt"), _PAIR.format("prompt", "completion")),
    Layout(("prompt", "response"), _PAIR.format("prompt", "response")),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` marks an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layout_of(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The first declared layout whose fingerprint its own columns have; other columns don't matter."""
    for layout in layouts:
        own = {p.split("[")[0].split(".")[0] for p in layout.paths}
        paths = field_paths(T.StructType([f for f in schema if f.name in own]))
        if fingerprint(paths) == fingerprint(layout.paths):
            return layout
    raise ValueError(f"no layout is declared for the fields {sorted(field_paths(schema))}")


def to_turns(records: DataFrame, id_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The id column and turns, an array of (role, text) without nulls.

    Rows of one turn each are sorted by their order column, then by role and
    text, so ties and repeated rows come out the same in every run.
    """
    layout = layout_of(records.schema, layouts)
    turns = F.expr(layout.turns)
    if layout.order:
        one = F.struct(F.col(layout.order).alias("at"), turns[0].alias("turn"))
        gathered = records.groupBy(id_col).agg(F.array_sort(F.collect_list(one)).alias("rows"))
        found = gathered.select(id_col, F.transform("rows", lambda r: r["turn"]).alias("turns"))
    else:
        found = records.select(id_col, F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")).alias("turns"))
    whole = lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
    )
    return found.withColumn("turns", F.transform("turns", whole))


def escaped(text: F.Column) -> F.Column:
    """Text in which no control string occurs: ``<|`` gets a backslash, ``<\\|`` one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: F.Column) -> F.Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _plain_role(role: F.Column) -> F.Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def format_chats(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Chats as training text: the id column and segments, an array of (text, loss).

    The segments joined give the formatted chat. Those with loss are the
    assistant's messages; everything else is context. Null texts and roles
    count as empty. A chat without turns has no segments.
    """
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                part(F.concat(F.lit(START), _plain_role(t["role"]), F.lit("\n")), no),
                part(escaped(t["text"]), t["role"] == "assistant"),
                part(F.lit(f"{END}\n"), no),
            ),
        )
    )
    return to_turns(records, id_col).select(id_col, segments.alias("segments"))


def joined(segments: F.Column) -> F.Column:
    """Text of segments put together."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: F.Column) -> F.Column:
    """Turns, an array of (role, text), read from a formatted chat."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    head = len(START)

    def turn(part):
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        role = F.substring(role, F.lit(head + 1), F.length(role))
        plain = F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(plain.alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format every chat and sum up what can be read back from the result.

    Returns the id column, n_turns, turns_sha256 (of role, line feed, text,
    line feed for each turn), loss_chars and loss_sha256 (of the text that
    counts for the loss) and formatted_chars.
    """
    chats = format_chats(records, id_col).select(
        id_col,
        joined(F.col("segments")).alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""
        ).alias("learned"),
    )
    lines = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return chats.withColumn("turns", read_turns(F.col("formatted"))).select(
        id_col,
        F.size("turns").cast("bigint").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
