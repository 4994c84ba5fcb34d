"""Tell the language of a text from its words, and from parts of words it has not seen.

A known word votes with its log frequency in each language. An unseen word is
judged by its character n-grams: the longest ones first, and shorter ones only
if none of those is known either.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sqlweave.llm.shared import stored

_LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
# Unseen words remembered by one task.
_CACHE = 100_000


class WordModel:
    """Log frequencies of words and of their character n-grams in each language."""

    def __init__(self, words: pa.Table | None = None, grams: pa.Table | None = None, longest: int = 4):
        """Both tables have lang, part (the word or n-gram) and n (how often it occurs)."""
        self.languages = sorted(set(grams["lang"].to_pylist())) if grams else []
        self.longest = longest
        self.rows, counts = self._by_language(words)
        self.votes = self._logs(counts)
        # The first row is the even vote of a word without any known n-gram.
        found, counts = self._by_language(grams)
        self.grams = {gram: 1 + i for gram, i in found.items()}
        self.gram_votes = np.zeros((1 + len(found), len(self.languages)), np.float32)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        for size in np.unique(sizes):
            self.gram_votes[1:][sizes == size] = self._logs(counts[sizes == size])

    def _by_language(self, table: pa.Table | None) -> tuple[dict[str, int], np.ndarray]:
        """The row of every part, and the counts of that row in each language."""
        if not table:
            return {}, np.zeros((0, len(self.languages)))
        parts = table["part"].combine_chunks().dictionary_encode()
        column = {lang: i for i, lang in enumerate(self.languages)}
        counts = np.zeros((len(parts.dictionary), len(column)))
        counts[parts.indices.to_numpy(), [column[lang] for lang in table["lang"].to_pylist()]] = table["n"].to_numpy()
        return {part: i for i, part in enumerate(parts.dictionary.to_pylist())}, counts

    @staticmethod
    def _grams(word: str, size: int) -> list[str]:
        """The n-grams of a word, its ends marked; single characters without the marks."""
        padded = word if size == 1 else f"^{word}$"
        return [padded[i : i + size] for i in range(len(padded) - size + 1)]

    @staticmethod
    def _logs(counts: np.ndarray) -> np.ndarray:
        """Smoothed log frequencies, relative to the mean over languages."""
        if not len(counts):
            return np.zeros((0, 0), np.float32)
        table = counts + 0.5
        table = np.log(table / table.sum(axis=0))
        return (table - table.mean(axis=1, keepdims=True)).astype(np.float32)

    def _gram_rows(self, word: str) -> list[int]:
        """Rows of the longest known n-grams of an unseen word; their mean is its vote."""
        for size in range(self.longest, 0, -1):
            if found := [self.grams[g] for g in self._grams(word, size) if g in self.grams]:
                return found
        return [0]

    def predictor(self):
        """A function from text to (language, probability); it remembers unseen words for a while."""
        known, votes, languages = self.rows, self.votes, self.languages
        base = len(votes)
        table = np.concatenate([votes, np.zeros((_CACHE, len(languages)), np.float32)]) if base else votes
        extra: dict[str, int] = {}

        def rows_of(words: list[str]) -> list[int]:
            if len(extra) + len(words) > _CACHE:
                extra.clear()
            rows, grams, sizes, first = [], [], [], base + len(extra)
            for word in words:
                at = known.get(word)
                if at is None:
                    at = extra.get(word)
                if at is None:
                    at = extra[word] = base + len(extra)
                    own = self._gram_rows(word)
                    grams += own
                    sizes.append(len(own))
                rows.append(at)
            if sizes:
                ends = np.cumsum(sizes)
                sums = np.add.reduceat(self.gram_votes[grams], ends - sizes, axis=0)
                table[first : first + len(sizes)] = sums / np.array(sizes, np.float32)[:, None]
            return rows

        def predict(text: str | None) -> tuple[str, float]:
            words = Counter(_LETTERS.findall((text or "").lower()))
            if not words or not base:
                return UNKNOWN, 0.0
            total, keys = np.zeros(len(languages)), list(words)
            weights = np.fromiter(words.values(), np.float32, len(keys))
            step = _CACHE // 2
            for at in range(0, len(keys), step):
                total += weights[at : at + step] @ table[rows_of(keys[at : at + step])]
            share = np.exp(total - total.max())
            best = int(share.argmax())
            return languages[best], float(share[best] / share.sum())

        return predict


def _count_grams(counts: DataFrame, longest: int = 4) -> DataFrame:
    """How often each n-gram occurs in each language, from the counts of all its words."""
    marked = F.concat(F.lit("^"), "part", F.lit("$"))
    grams = [
        F.regexp_extract_all("part" if size == 1 else marked, F.lit(rf"(?=([\p{{L}}^$]{{{size}}}))"), F.lit(1))
        for size in range(1, longest + 1)
    ]
    rows = counts.select("lang", F.explode(F.flatten(F.array(*grams))).alias("part"), "n")
    return rows.groupBy("lang", "part").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """About ``most`` words of each language; a hash picks among the equally frequent ones at the end."""
    levels = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("words"))
    upto = F.sum("words").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    levels = levels.select("lang", "n", ((most - upto + F.col("words")) / F.col("words")).alias("share"))
    draw = F.pmod(F.xxhash64("part"), F.lit(1 << 30)) / float(1 << 30)
    return counts.join(levels, ["lang", "n"]).where(draw < F.col("share")).select("lang", "part", "n")


def fit_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_texts: int = 3_000,
    max_words: int = 80_000,
) -> WordModel:
    """Learn from rows with a language.

    About ``max_texts`` texts of each language are read, picked by a hash of
    the id. The model has the n-grams of all their words, and about
    ``max_words`` words of each language, the most frequent ones; rarer words
    are judged by their n-grams.
    """
    rows = labelled.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return WordModel()
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max_texts / n)])
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    picked = rows.where(draw < share[F.col(lang_col)])
    word = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0)))
    words = picked.select(F.col(lang_col).alias("lang"), word.alias("part"))
    counts = stored(words.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n")), "language-words")
    return WordModel(_most_frequent(counts, max_words).toArrow(), _count_grams(counts).toArrow())


def predict_languages(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and its probability for every text: the id column, lang_pred and score.

    Texts that are null or have no letter get ``und`` and 0; so does every
    text if the model has learned nothing. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predictor()
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column(1)]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[id_col, "lang_pred", "score"],
            )

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
