"""The text operators applied to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import (bpe, centroids, chat, compression_classifier, decontaminate, html_text,
                           katz, mixing, quality_rules, url_filter, warc)
from claimflow.llm.common import store
from claimflow.session import read_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIN_QUALITY = 0.3


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    docs = read_table(spark, sf_dir, "documents")
    sized = store(docs.select(
        "doc_id", "source", mixing.n_tokens(F.col("text")).alias("size"),
        mixing.mixing_hash(F.col("doc_id"), F.col("text")).alias("h")), "mix_sized")
    plan = mixing.plan_mix(sized, SOURCE_WEIGHTS)
    plan = plan.select(F.struct(*plan.columns).alias("plan"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan.source"))).select(
        "doc_id", "size", "plan.source_size", "plan.target",
        (F.col("size") * mixing.times_taken(F.col("h"), F.col("plan"))).alias("taken"))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether it passes its group's rules."""
    docs = read_table(spark, sf_dir, "documents")
    measured = store(docs.select("doc_id", "lang", "source",
                                 quality_rules.counts(F.col("text")).alias("c")), "quality_counts")
    return quality_rules.judge(measured, "c").select(
        "doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words",
        quality_rules.base_failed(F.col("c")).alias("base_failed"), "kept")


def label_fold(doc_id: F.Column, folds: int) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_labels(labels: DataFrame) -> DataFrame:
    """Quality labels outside the held-out fold."""
    return labels.where(label_fold(F.col("doc_id"), 5) != 0).select(
        "doc_id", F.col("quality").alias("label"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document from the compression classifier."""
    docs = read_table(spark, sf_dir, "documents")
    model = compression_classifier.train(docs, quality_labels(read_table(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", compression_classifier.quality_score(
        F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(label_fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back: digests of the turns and
    of the text under the loss mask."""
    formatted = chat.format_conversations(chat.canonical_turns(conversations))
    read = formatted.withColumn("turns", chat.parse_turns(F.col("formatted")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                 F.lit("\n"))), "")
    loss = chat.masked_text(F.col("formatted"), F.col("loss_spans"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page without its surroundings."""
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text")
                        ).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives, normalised and read back."""
    pages = warc.payload_digests(read_table(spark, sf_dir, "pages"))
    return warc.read_archives(warc.normalise_archives(warc.write_archives(pages))).drop("url")


# Rules of the URL filter: host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which rule decides on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.build_index(rules)).select("page_id", "judged.*")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark text, with the text's id."""
    docs, benchmark = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    return decontaminate.find_overlaps(docs, benchmark).select(
        "doc_id", F.col("item").alias("item_id"), "item_words", "matched_words")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = F.coalesce(label_fold(F.col("doc_id"), 7) == 2, F.lit(False))
    return katz.score_documents(read_table(spark, sf_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text they decode to."""
    vocabulary = bpe.read_vocabulary()
    encoded = read_table(spark, sf_dir, "documents").select(
        "doc_id", bpe.token_ids(F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decoded_text(F.col("ids"), vocabulary))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


CLUSTERS = 40
ROUNDS = 5
CLUSTER_SEED = 2


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of forty centroids for every usable embedding."""
    vectors = centroids.integer_vectors(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    return centroids.cluster(vectors, CLUSTERS, ROUNDS, CLUSTER_SEED).withColumnRenamed("id", "vec_id")
