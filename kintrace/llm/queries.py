"""Jobs over the text tables of a folder: documents, labels, pages, benchmark and conversations.

Each takes (spark, root), where `root` holds `<table>.parquet`, and returns what
its operator finds for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kintrace.llm import archive, bpe, decontaminate, importance, language_id, mixing, quality, repeats, search, simhash, url_filter
from kintrace.session import scratch_path

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, then lists the archived records: page_id, payload size and digest, and what they refer to."""
    packages = archive.write_packages(table(spark, root, "pages"), scratch_path(spark, "archive"))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return archive.read_records(packages).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "url", "intact")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has seen three quarters of them; the rest is held out."""
    docs = table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language_id.fit_languages(docs.filter(~F.col("held_out")))
    return language_id.identify(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold copies of benchmark items, with the item and the alignment's score."""
    return decontaminate.leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints within two bits."""
    return simhash.near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a mix of one and a half times the corpus with weighted sources."""
    return mixing.fair_mix(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once 100-byte strings found earlier in the corpus are gone."""
    return repeats.without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks every page's URL by the rules above, and by a learned model where none fits."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """A sample of the documents that resembles trusted text."""
    return importance.resample(table(spark, root, "documents"), table(spark, root, "labels"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether it is good enough to keep."""
    return quality.judge(table(spark, root, "documents"), table(spark, root, "labels"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that score highest for the words of each benchmark item."""
    return search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def token_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes and decodes every document, and returns digests of its token ids and of the text that comes back.

    `tokenizer` is a tokenizers file, by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode_texts(bpe.encode_texts(table(spark, root, "documents"), tokenizer), tokenizer)
    return bpe.id_digests(decoded.select("doc_id", "input_ids", F.sha2("text", 256).alias("decoded_sha256"))).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
