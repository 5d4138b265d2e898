"""Ranked lexical search: the documents that score highest for each of many queries, found by norm buckets."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kintrace.llm.common import stored, text_blocks

# Characters of query text that one pass over the documents answers; more queries take several passes.
BLOCK_CHARS = 16 << 20
# Documents of a bucket have at least this share of its greatest length, unless the bucket is small.
ALIKE, SMALL, LARGE = 0.9, 256, 4096
# One document in so many gives the first bounds.
DRAWN = 50
# Bounds are computed in doubles; this allows for their rounding.
SLACK = 1 + 1e-9
# ASCII digits, letters and all bytes of other characters make terms; A-Z become lower case, the rest separates.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Queries:
    """Queries as vectors over the terms of all of them; `weigh` sets what depends on the corpus."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        counts = [Counter(terms(t.encode())) for _, t in items]
        self.ids = [i for i, _ in items]
        self.number = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.number[w] for w in c], np.int64) for c in counts]
        self.times = [np.array(list(c.values()), np.int64) for c in counts]

    def weigh(self, docs: int, words: int, having: dict[int, int]) -> None:
        """Takes the numbers of documents, of their terms, and of documents that hold each term."""
        self.docs, self.words = docs, max(words, 1)
        self.weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * having.get(i, 0) + 1))) for i in range(len(self.number))], np.int64)
        for i, (term, times) in enumerate(zip(self.terms, self.times)):
            heavy = np.argsort(-self.weight[term] * times, kind="stable")
            self.terms[i], self.times[i] = term[heavy], times[heavy]
        self.sides = [np.sqrt(self.weight[t]) * n for t, n in zip(self.terms, self.times)]
        # Length of each query without its first 0, 1, 2, ... terms.
        self.rest = [np.sqrt(np.r_[np.cumsum((s ** 2)[::-1])[::-1], 0]) for s in self.sides]

    def impacts(self, n: np.ndarray, sizes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each term of documents with `n` terms counts, before its weight."""
        m = 75 + 25 * n * self.docs // self.words
        return 1_000_000_000 * times // (1000 * times + 12 * np.repeat(m, sizes))


def _flat(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes, terms and numbers of the vectors of a batch."""
    return np.diff(b["terms"].offsets.to_numpy()), b["terms"].flatten().to_numpy().astype(np.int64), b["times"].flatten().to_numpy().astype(np.int64)


class Best:
    """The highest-scoring documents seen so far for every query, and the score that another one must reach."""

    def __init__(self, queries: Queries, k: int, least: list[int]) -> None:
        self.q, self.k, self.least = queries, k, list(least)
        self.score, self.doc = ([np.zeros(0, np.int64)] * len(least) for _ in range(2))

    def add(self, doc: np.ndarray, norm: np.ndarray, sizes: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Searches a bucket: documents in falling order of length.

        A query whose length times that of the first document stays under its bound
        skips the bucket.  Else its heaviest terms are looked up, so many that the
        others cannot reach the bound alone.  What a document has of these terms, and
        at most the product of the remaining lengths, decides whether it is scored.
        """
        q, n = self.q, len(doc)
        order = np.argsort(term, kind="stable")
        row, impact = np.repeat(np.arange(n), sizes)[order], impact[order]
        place = np.searchsorted(term[order], np.arange(len(q.number) + 1))
        for i, (own, times, side, rest) in enumerate(zip(q.terms, q.times, q.sides, q.rest)):
            least = self.least[i]
            first = int(np.searchsorted(-rest * norm[0] * SLACK, -least, "right"))  # terms to look up
            if not first or not len(own):
                continue
            first = min(first, len(own))
            found = [slice(place[t], place[t + 1]) for t in own]
            score, seen = np.zeros(n, np.int64), np.zeros(n)
            for t, at, much in zip(own[:first], found, times):
                score[row[at]] += q.weight[t] * much * impact[at]
                seen[row[at]] += q.weight[t] * impact[at].astype(float) ** 2
            bound = score + rest[first] * np.sqrt(np.maximum(norm ** 2 * SLACK - seen, 0))
            alive = np.flatnonzero((bound * SLACK >= least) & (score > 0 if first == len(own) else True))
            if not len(alive):
                continue
            for t, at, much in zip(own[first:], found[first:], times[first:]):
                score[row[at]] += q.weight[t] * much * impact[at]
            alive = alive[(score[alive] >= least)]
            score, docs = np.r_[self.score[i], score[alive]], np.r_[self.doc[i], doc[alive]]
            top = np.lexsort((docs, -score))[:self.k]
            self.score[i], self.doc[i] = score[top], docs[top]
            if len(top) == self.k:
                self.least[i] = max(least, int(score[top[-1]]))

    def rows(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.doc)), [len(d) for d in self.doc])
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate([*self.doc, np.zeros(0, np.int64)])),
                                           pa.array(np.concatenate([*self.score, np.zeros(0, np.int64)]))], ["query", "doc_id", "score"])


def _search(vectors: DataFrame, queries: Queries, k: int, least: list[int]) -> DataFrame:
    """The `k` best documents of each query with a score of at least `least`: query, doc_id, score and rank."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, term, times = _flat(b)
            parts = queries.weight[term] * queries.impacts(b["n"].to_numpy(), sizes, times).astype(float) ** 2
            norm = np.sqrt(np.bincount(np.repeat(np.arange(len(b)), sizes), parts, len(b)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(norm)], [*b.schema.names, "norm"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k, least)
        for b in batches:
            sizes, term, times = _flat(b)
            doc, norm, end = b["doc_id"].to_numpy(), b["norm"].to_numpy(), np.r_[0, np.cumsum(sizes)]
            impact = queries.impacts(b["n"].to_numpy(), sizes, times)
            a = 0
            while a < len(doc):
                alike = int(np.searchsorted(-norm, -norm[a] * ALIKE, "right"))
                z = min(max(alike, a + SMALL), a + LARGE, len(doc))
                best.add(doc[a:z], norm[a:z], sizes[a:z], term[end[a]:end[z]], impact[end[a]:end[z]])
                a = z
        yield best.rows()

    measured = vectors.mapInArrow(measure, "doc_id long, n long, terms array<int>, times array<int>, norm double")
    found = measured.sortWithinPartitions(F.desc("norm")).mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block: int = BLOCK_CHARS) -> DataFrame:
    """The `k` documents (doc_id, text) that score highest for every item (item_id, text).

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII; only A-Z are folded.  A term weighs more the fewer documents hold it,
    counts less with each repetition, and less in long documents.  Scores are whole
    numbers; equal ones go by ascending doc_id.

    Each document becomes a vector over the items' terms.  A first search, over one
    in DRAWN documents, gives every item a score that its k-th best document surely
    reaches.  Then each task takes its documents in order of vector length, bucket
    by bucket, and skips those that cannot reach that score (see `Best.add`), so
    few rows leave a task.  The items go to every task in blocks of bounded size.

    Returns item_id, rank (from 1), doc_id and score above 0.  Null and empty texts
    have no terms; they match nothing and don't count.  Documents without a doc_id
    count in the statistics but are not returned.  Every row is a document or an
    item of its own, also one with an id that occurs before.
    """
    text, found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), []
    for rows in text_blocks(items, "item_id", block):
        queries = Queries(rows)

        def count(batches: Iterator[pa.RecordBatch], number=queries.number) -> Iterator[pa.RecordBatch]:
            for b in batches:
                n, sizes, term, times = [], [0], [], []
                for t in b["text"]:
                    counts = Counter(terms(t.as_py()))
                    own = counts.keys() & number.keys()
                    n.append(counts.total())
                    sizes.append(sizes[-1] + len(own))
                    term += [number[w] for w in own]
                    times += [counts[w] for w in own]
                lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, pa.int32())) for x in (term, times)]
                out = pa.RecordBatch.from_arrays([b["doc_id"], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])
                yield out.filter(pa.array(np.array(n) > 0))

        vectors = stored(text.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>"), "term-vectors")
        total = vectors.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
        queries.weigh(*total, {r[0]: r[1] for r in having.toLocalIterator()})
        usable = vectors.filter("doc_id is not null and size(terms) > 0")
        least = [1] * len(rows)
        for r in _search(usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(DRAWN)) == 0), queries, k, least).filter(F.col("rank") == k).toLocalIterator():
            least[r.query] = r.score
        ids = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
        found.append(_search(usable, queries, k, least).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
