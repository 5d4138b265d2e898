"""From raw documents to a training mix: filter, de-duplicate, decontaminate and mix.

Each stage takes (spark, docs, root), where `root` holds the tables labels and
benchmark, and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kintrace.llm import decontaminate, mixing, quality, repeats, simhash
from kintrace.llm.common import stored
from kintrace.llm.queries import table


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rejects short, repetitive and low-quality documents."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that occur earlier in the corpus out of the texts."""
    return repeats.drop_repeats(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontaminate.drop_leaks(docs, table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps what the weighted mix takes, with the number of copies of each document."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table documents; each stage's result is stored before the next begins."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
