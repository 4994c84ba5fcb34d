"""Turn raw documents into a training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns the same
columns; the last repeats documents as the mix wants them. ``run`` writes every
stage's result to the shared checkpoint folder, so a failed stage starts again
from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlweave.llm.benchmark_overlap import remove_overlap
from sqlweave.llm.mixing import mix_sources
from sqlweave.llm.quality import fit_quality, score_quality
from sqlweave.llm.repeated_passages import cut_repeats, joined_text
from sqlweave.llm.shared import shipped, stored
from sqlweave.llm.similar_documents import similar_documents
from sqlweave.sources.tables import read_table

# Bytes from which a passage found elsewhere is cut: about 40 words.
PASSAGE_BYTES = 200


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among the given ones."""
    return docs.join(shipped(stored(ids.select("doc_id"), "dropped-documents")), "doc_id", "left_anti").select(*docs.columns)


def _updated(rows: DataFrame, text: F.Column, changed: F.Column, columns: list[str]) -> DataFrame:
    """The columns of documents, with a new text and its length where it has changed."""
    new = {"text": text, "n_chars": F.length(text).cast("int")}
    return rows.select(*[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in columns])


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the quality labels rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, score_quality(docs, model).where("score < 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of similar ones."""
    return _without(docs, similar_documents(docs).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages found in several places; drop documents of which nothing is left."""
    cut = cut_repeats(docs, width=PASSAGE_BYTES, whole_rows=True)
    rows = cut.select("row.*", joined_text().alias("__left"), (F.col("n_spans") > 0).alias("__cut"))
    return _updated(rows.where("NOT __cut OR trim(__left) <> ''"), F.col("__left"), F.col("__cut"), docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages; drop documents that mostly consist of them."""
    rows = remove_overlap(docs.withColumn("__old", F.col("text")), read_table(spark, sf_dir, "benchmark"))
    return _updated(rows, F.col("text"), ~F.col("text").eqNullSafe(F.col("__old")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents to meet the sources' shares; column copy numbers the repeats.

    Rows with one doc_id are repeated alike, each by itself. A column that is
    already named copy is replaced.
    """
    plan = mix_sources(docs).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    plan = stored(plan.where("__copies > 0"), "document-copies")
    wanted = docs.join(shipped(plan), F.col("doc_id").eqNullSafe(F.col("__id")))
    columns = [c for c in docs.columns if c != "copy"]
    return wanted.select(*columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("copy"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_bad_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", remove_benchmarks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
