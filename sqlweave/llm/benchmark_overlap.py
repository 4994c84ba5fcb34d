"""Find and remove passages of evaluation items inside training text.

The items' words go into one generalised suffix automaton: a small machine that
reads a document word by word and knows, after each, the longest run of words
ending there that stands in any item. Runs that reach the wanted length are the
contaminated ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.llm.shared import shipped, stored, text_bytes
from sqlweave.operators.broadcast import measure

# Word bytes lower-cased; every other ASCII byte parts words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")
# Item text held by one automaton; larger item sets are read in several passes.
BLOCK_BYTES = 1024 * 1024

_SPAN = "struct<start:int,end:int,first_byte:int,end_byte:int>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of items.

    A state stands for word runs that end at the same places of the items;
    ``lengths`` has its longest run, ``links`` the state of the longest run
    that ends at more places.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.items: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for item, words in items:
            state = 0
            for count, word in enumerate(words, 1):
                state = self._extend(state, word)
                if count >= window:
                    self.items[state].add(item)
        self._finish(items)

    def _state(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the run of ``state`` plus ``word``, parted from longer runs if need be."""
        target = self.steps[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._state(self.lengths[state] + 1, self.links[target], dict(self.steps[target]))
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.steps[state]:
            return self._split(state, word)
        new = self._state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, word)
        return new

    def _finish(self, items: list[tuple[str, list[bytes]]]) -> None:
        # Later items may have split the states of earlier ones, so short items are placed at the end.
        for item, words in items:
            if 0 < len(words) < self.window:
                state = 0
                for word in words:
                    state = self.steps[state][word]
                self.short[state].append((len(words), item))
        order = sorted(range(1, len(self.steps)), key=self.lengths.__getitem__)
        for state in reversed(order):
            link = self.links[state]
            if state in self.items and self.lengths[link] >= self.window:
                self.items[link] |= self.items[state]
        # The match length from which a state means a hit.
        self.alarm = [self.window] * len(self.steps)
        for state in order:
            own = min((k for k, _ in self.short.get(state, ())), default=self.window)
            self.alarm[state] = min(own, self.alarm[self.links[state]])

    def _found(self, state: int, length: int, items: set[str]) -> int:
        """Add the items whose windows end here; return the length of the longest hit."""
        best = length if length >= self.window else 0
        while state > 0:
            if length >= self.window and self.lengths[self.links[state]] < self.window <= self.lengths[state]:
                items |= self.items[state]
            for size, item in self.short.get(state, ()):
                if size <= length:
                    items.add(item)
                    best = max(best, size)
            state = self.links[state]
        return best

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans of hit words, merged and in order, and the items they come from."""
        steps, links, lengths, alarm = self.steps, self.links, self.lengths, self.alarm
        state = length = 0
        spans: list[list[int]] = []
        items: set[str] = set()
        for at, word in enumerate(words):
            step = steps[state]
            if word in step:
                state = step[word]
                length += 1
            else:
                while state and word not in steps[state]:
                    state = links[state]
                length = lengths[state]
                if word in steps[state]:
                    state = steps[state][word]
                    length += 1
            if length >= alarm[state]:
                start = at + 1 - self._found(state, length, items)
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, at + 1])
        return spans, items


def _scanner(automaton):
    """Arrow task: scan each text with the shipped automaton."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton.value
        for batch in batches:
            counts, all_spans, all_items = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                words = words_of(text)
                spans, items = machine.scan(words)
                counts.append(len(words))
                all_items.append(sorted(items))
                if spans:
                    place = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
                    spans = [(a, b, place[a][0], place[b - 1][1]) for a, b in spans]
                all_spans.append([dict(zip(("start", "end", "first_byte", "end_byte"), s, strict=True)) for s in spans])
            span = pa.struct([(k, pa.int32()) for k in ("start", "end", "first_byte", "end_byte")])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(all_spans, pa.list_(span)),
                    pa.array(all_items, pa.list_(pa.string())),
                ],
                names=["id", "n_words", "spans", "items"],
            )

    return run


def _merged(spans: F.Column) -> F.Column:
    """Join overlapping spans of several passes."""
    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        apart = F.coalesce(span["start"] > last["end"], F.lit(True))
        longer = F.struct(
            last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
            last["first_byte"].alias("first_byte"), F.greatest(last["end_byte"], span["end_byte"]).alias("end_byte"),
        )
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{_SPAN}>"), add)


def find_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Words of documents that lie in a run of ``window`` words also found in an item.

    An item with fewer words counts as one run; one without words never
    matches. Returns one row per document, repeated rows and ids included: the id column, n_words, spans
    (merged stretches of hit words, with their bytes) and items (ids as text,
    sorted). Null and empty texts have no words. Items are split into blocks of
    ``block_bytes``, each read against all documents, so one automaton stays
    small however many items there are.
    """
    # The digest keeps different texts with one id apart when the results of blocks meet.
    text = text_bytes(text_col)
    key = F.struct(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"))
    texts = docs.select(key.alias("id"), text.alias("text"))
    chosen = stored(
        items.select(F.col(item_id_col).cast("string").alias("item"), text_bytes(item_text_col).alias("text"))
        .where(F.col("item").isNotNull()),
        "evaluation-items",
    )
    blocks = max(1, -(-measure(chosen).bytes // block_bytes))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words bigint, spans array<{_SPAN}>, items array<string>"
    parts = []
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator()
        machine = ItemAutomaton([(r.item, words_of(bytes(r.text))) for r in rows], window)
        parts.append(texts.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast(machine)), schema))
    out = parts[0]
    if len(parts) > 1:
        for more in parts[1:]:
            out = out.unionByName(more)
        out = out.groupBy("id").agg(
            F.max("n_words").alias("n_words"),
            _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            (F.count(F.lit(1)) / len(parts)).cast("int").alias("rows"),
        )
        out = out.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return out.select(F.col("id.id").alias(id_col), "n_words", "spans", "items")


def hit_words(spans: str = "spans") -> F.Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def remove_overlap(docs: DataFrame, items: DataFrame, max_share: float = 0.5, window: int = 10) -> DataFrame:
    """Cut item passages out of documents; drop documents that mostly consist of them.

    ``docs`` has text and any other columns, all of which come back whatever
    their names. A document goes when more than ``max_share`` of its words are
    hit; other texts lose just the hit stretches, and texts without any, null
    and empty ones included, stay as they are. Equal texts fare alike, so
    repeated rows and ids need no care.
    """
    digest = F.sha2(text_bytes("text"), 256)
    found = find_overlap(docs.select(digest.alias("digest"), "text"), items, "digest", window=window)
    hits = found.where(F.size("spans") > 0).dropDuplicates(["digest"])
    hits = stored(hits.select(F.struct("digest", "n_words", "spans").alias("__hits")), "overlap-spans")
    spans = F.col("__hits.spans")
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end_byte"]))
    starts = F.concat(F.transform(spans, lambda s: s["first_byte"]), F.array(F.octet_length("text")))
    raw = F.col("text").cast("binary")
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(raw, a + 1, b - a).cast("string"))
    text = F.when(spans.isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    kept = docs.join(shipped(hits), digest == F.col("__hits.digest"), "left").where(
        spans.isNull() | (hit_words("__hits.spans") <= max_share * F.col("__hits.n_words"))
    )
    return kept.withColumn("text", text).select(*docs.columns)
