"""The corpus operations applied to a folder of tables, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlweave.llm import benchmark_overlap, captures, language, manifest, mixing, quality, repeated_passages
from sqlweave.llm import token_files as token_storage
from sqlweave.llm import url_filters, whitening
from sqlweave.llm import embedding_neighbours as embedding_links
from sqlweave.llm import similar_documents as near_copies
from sqlweave.llm.shared import stored
from sqlweave.session import work_dir
from sqlweave.sources.tables import read_table


def _id_remainder(parts: int) -> F.Column:
    """Splits documents into parts by a checksum of the id, to hold some of them out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def repeated_passage_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what is left once every 400-byte string found elsewhere is cut."""
    cut = repeated_passages.cut_repeats(read_table(spark, sf_dir, "documents"))
    digest = F.sha2(repeated_passages.joined_bytes(), 256)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", digest.alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words that stand in a 10-word run of a benchmark item, and the items they come from."""
    docs, items = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    hit = benchmark_overlap.hit_words()
    return benchmark_overlap.find_overlap(docs, items).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = quality.fit_quality(docs, labels.where(_id_remainder(3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_languages(docs.where(_id_remainder(5) != 0))
    return language.predict_languages(docs, model).select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed 5 to 2 to 1 in turn, none more than three times."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


#: Verdict and host/path of the URL rules; the longest that fits wins.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by its path template."""
    return url_filters.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 80 percent common five-word shingles."""
    return near_copies.similar_documents(read_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of 0.98 or more."""
    return embedding_links.link_embeddings(read_table(spark, sf_dir, "embeddings"))


def capture_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from WARC files, found through their index by its URL."""
    pages = read_table(spark, sf_dir, "pages")
    folder = work_dir(spark, "capture-archive")
    captures.write_archive(pages, folder)
    index = captures.index_archive(captures.archive_files(spark, folder), work_dir(spark, "capture-index"))
    places = captures.find_captures(pages.select(captures.capture_key().alias("key")), index)
    read = captures.read_captures(places).select(
        F.col("id").cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("size"),
        F.sha1("payload").alias("digest"),
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
    read = stored(read, "read-captures")
    full = read.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("size").alias("full_size"), F.col("digest").alias("full_digest")
    )
    return read.join(full, "refers_to", "left").select(
        "page_id",
        F.coalesce("full_size", "size").alias("payload_bytes"),
        F.coalesce("full_digest", "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 16) -> DataFrame:
    """Leading whitened components of all embeddings, on a grid of 64 steps to one; equal ones are fitted once.

    Entries become whole numbers, so that the distance to the mean, ``deviation``,
    can be given exactly (null if it exceeds 64 bits).
    """
    rows = whitening.usable_vectors(read_table(spark, sf_dir, "embeddings"), "embedding")
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = rows.select("vec_id", grid.alias("vector"))
    fitted = stored(rows.select("vector").distinct(), "different-vectors")
    model = whitening.fit_whitening(fitted, components=components)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    sums = fitted.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    totals = F.array(*[F.lit(r["sum"]).cast("bigint") for r in sums])
    gaps = F.zip_with("vector", totals, lambda x, s: x * model.count - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    found = whitening.whiten(rows, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(fitted, model)).alias("identity_error"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document as read back from compressed files: place, number and checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, sf_dir, "documents")
    files = token_storage.write_token_files(docs, work_dir(spark, "tokens"), vocabulary, end_id=1, words_apart=True)
    return token_storage.read_token_files(files).select(
        F.col("id").alias("doc_id"),
        "start",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest and proof of every document; a seventh is checked after a change, which must be noticed."""
    docs = read_table(spark, sf_dir, "documents")
    leaf = manifest.row_digest("doc_id", "source", "lang", "n_chars", "text")
    changed = manifest.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(_id_remainder(7) == 0, changed).otherwise(leaf).alias("presented"))
    proven = manifest.merkle_proofs(rows).withColumn("folded_root", manifest.folded_root("presented"))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest().alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
