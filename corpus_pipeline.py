"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept. Between stages the
documents are written to the shared work folder, so a lost executor repeats part
of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import compression_classifier, decontaminate, jaccard_join, mixing, quality_rules
from claimflow.llm.common import store
from claimflow.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, quality_labels
from claimflow.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from labelled documents
    outside the held-out fold. NULL and empty texts are judged like any other text."""
    model = compression_classifier.train(read_table(spark, sf_dir, "documents"),
                                         quality_labels(read_table(spark, sf_dir, "labels")))
    return docs.where(compression_classifier.quality_score(F.col("text"), model) >= MIN_QUALITY)


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    return quality_rules.filter_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_per_group(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions; documents may repeat."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
