"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash buckets of character n-grams, and characters counted at a time.
DIMS = 4096
SLICE = 1 << 18
# About as many texts per language as the centroids are fitted on.
PER_LANGUAGE = 400


def gram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the 1- to 3-letter n-grams of a whole text, in lower case, with word borders."""
    counts = np.zeros(DIMS)
    text = text or ""
    for at in range(0, len(text), SLICE):
        # Two characters of the slice before carry the n-grams across the border.
        letters = " ".join(re.findall(r"[^\W\d_]+", text[max(0, at - 2):at + SLICE].lower()))
        c = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.uint64) if letters else np.zeros(0, np.uint64)
        for n in (1, 2, 3):
            if len(c) >= n:
                key = np.zeros(len(c) - n + 1, np.uint64)
                for i in range(n):
                    key = key * np.uint64(0x100000001B3) + c[i:len(c) - n + 1 + i] + np.uint64(n)
                mixed = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
                counts += np.bincount(mixed.astype(np.int64), minlength=DIMS)
    return counts


def _vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    x = np.log1p(np.array([gram_counts(t) for t in texts]).reshape(-1, DIMS)) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _cluster(x: np.ndarray, k: int, rounds: int) -> np.ndarray:
    """Spherical k-means; starts from texts far from each other."""
    picked = [0]
    for _ in range(min(k, len(x)) - 1):
        picked.append(int((x @ x[picked].T).max(1).argmin()))
    centres = x[picked]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        sums = np.array([x[own == i].sum(0) if (own == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, centroids with their languages, and the least cosine each accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accept: np.ndarray


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, k: int = 4, rounds: int = 8) -> LanguageModel:
    """Learns from rows (doc_id, text, lang) whose text has a letter and whose lang is known.

    Document frequencies count all rows.  Centroids are fitted on about
    `per_language` texts of each language (all of a smaller one), chosen by a hash of doc_id.  A centroid
    accepts texts about as near as its own: down to 0.6 of the least cosine among them.
    The model has a few rows per language and no more.
    """
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMS, np.int64), 0
        for b in batches:
            for t in b["text"]:
                seen += gram_counts(t.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, np.arange(DIMS)]), pa.array(np.r_[n, seen])], ["gram", "docs"])

    df = {r.gram: r.docs for r in known.select("text").mapInArrow(frequencies, "gram long, docs long")
          .groupBy("gram").agg(F.sum("docs").alias("docs")).collect()}
    idf = np.array([np.log((1 + df.get(-1, 0)) / (1 + df.get(i, 0))) + 1 for i in range(DIMS)])

    # Texts whose hash falls under their language's share: no language has to be ranked in one task.
    n = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    chosen = known.join(F.broadcast(n), "lang").filter(draw < per_language / F.col("_n")).select("doc_id", "text", "lang")

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        x = _vectors(list(rows.sort_values("doc_id")["text"]), idf)
        centres = _cluster(x, k, rounds)
        near, own = (x @ centres.T).max(1), (x @ centres.T).argmax(1)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres), "accept": [
            0.6 * near[own == i].min() if (own == i).any() else 0.0 for i in range(len(centres))]})

    found = (chosen.groupBy("lang")
             .applyInPandas(centroids, "lang string, centre array<double>, accept double").orderBy("lang", "centre").collect())
    return LanguageModel(idf, np.array([r.centre for r in found]).reshape(-1, DIMS), [r.lang for r in found],
                         np.array([r.accept for r in found]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: that of the centroid with the highest cosine.

    Returns doc_id, lang_pred, score (that cosine, 0 to 1) and rejected: true if the
    text is further from the centroid than it accepts, so that it may be in none of
    the learned languages.  A text that is null or has no letter is `und` with score
    0, and so is every text if nothing was learned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                texts = part["text"].to_pylist()
                lettered = np.array([any(map(str.isalpha, t or "")) for t in texts]) & bool(model.languages)
                cosine = _vectors(texts, model.idf) @ model.centroids.T if model.languages else np.zeros((len(texts), 1))
                best = cosine.argmax(1)
                score = np.where(lettered, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0.0)
                langs = [model.languages[i] if ok else "und" for i, ok in zip(best, lettered)]
                rejected = ~lettered | (score < model.accept[best] if model.languages else True)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(langs, pa.string()), pa.array(score), pa.array(rejected)],
                                                 ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
