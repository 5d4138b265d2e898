"""Benchmark decontamination: rare n-gram seeds, then local alignment."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.llm.common import stored, text_blocks

# Characters of benchmark text that one pass over the documents looks for; larger benchmarks take several passes.
BLOCK_CHARS = 32 << 20
# Table cells of alignments computed at a time, and stretches that wait for theirs.
CELLS, ALIGN = 1 << 22, 512
MATCH, MISMATCH, GAP = 2, -1, -1
# Items of fewer words are sought whole.
SHORT = 4
# A word is a run of letters and digits; scripts that are written without spaces have one word per character.
UNSPACED = "฀-๿぀-ヿ㐀-鿿豈-﫿"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Seeds:
    """The seeds of a block of test items, found in texts by word numbers.

    A seed is a pair of neighbouring words of an item; in a text one other word may
    stand between them.  An alignment that reaches `score` leaves at most two thirds
    of (1 - score) of an item's words unmatched, and any other break between two
    pairs costs two gaps.  So it holds at least (4 * score - 1) / 3 of the item's
    words in such pairs, less one (`need`), and no copy is lost by asking for them.
    """

    def __init__(self, items: list[tuple[int | None, str]], score: float) -> None:
        split = [(i, _words(t)) for i, t in items]
        split = [(i, ws) for i, ws in split if ws]
        self.ids, self.score = [i for i, _ in split], score
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in split for w in ws}))}
        self.words = [np.array([self.number[w] for w in ws], np.int64) for _, ws in split]
        self.size = np.array([len(ws) for ws in self.words], np.int64)
        self.need = np.maximum(1, np.ceil((4 * score - 1) / 3 * self.size - 1 - 1e-9)).astype(int)
        self.whole = {n: {ws.tobytes(): i for i, ws in enumerate(self.words) if len(ws) == n} for n in range(1, SHORT)}
        self.twins = [[j for j in range(len(split)) if self.size[j] < SHORT and np.array_equal(self.words[j], ws)] if len(ws) < SHORT else [] for ws in self.words]
        pairs = [ws[:-1] << 32 | ws[1:] if len(ws) >= SHORT else np.zeros(0, np.int64) for ws in self.words]
        flat, item = np.concatenate([np.zeros(0, np.int64), *pairs]), np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        self.pair, self.which = np.unique(flat, return_inverse=True)
        order = np.argsort(self.which, kind="stable")
        self.item, self.place = item[order], np.searchsorted(self.which[order], np.arange(len(self.pair) + 1))
        self.rare = np.ones(len(flat), bool)

    def mark_rare(self, docs: np.ndarray) -> None:
        """Given how many documents hold each pair, leaves out each item's most common ones, all but one of those it needs.

        A copy then still holds a rare pair, and texts with common ones alone are passed over.
        """
        often = np.repeat(docs, np.diff(self.place))
        order = np.lexsort((-often, self.item))
        rank = np.arange(len(order)) - np.searchsorted(self.item[order], self.item[order])
        self.rare[order] = rank >= self.need[self.item[order]] - 1

    def find(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of a text, where pairs begin in it, and which."""
        number = self.number.get
        words = np.array([number(w, 0) for w in _words(text)], np.int64)
        hits, slots = [np.zeros(0, int)], [np.zeros(0, int)]
        for apart in (1, 2):
            at = np.flatnonzero((words[:-apart] > 0) & (words[apart:] > 0))
            if len(at) and len(self.pair):
                key = words[at] << 32 | words[at + apart]
                slot = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
                same = self.pair[slot] == key
                hits.append(at[same])
                slots.append(slot[same])
        return words, np.concatenate(hits), np.concatenate(slots)

    def regions(self, text: str | None) -> list[tuple[int, int, np.ndarray]]:
        """(item, start, words): stretches of the text that may hold a copy of the item."""
        words, hit, slot = self.find(text)
        found = []
        for n, known in self.whole.items():
            if known:
                for a in np.flatnonzero(np.isin(words, [np.frombuffer(k, np.int64)[0] for k in known])).tolist():
                    i = known.get(words[a:a + n].tobytes())
                    found += [(j, a, words[a:a + n]) for j in (self.twins[i] if i is not None else [])]
        n = self.place[slot + 1] - self.place[slot]
        seed = np.repeat(self.place[slot], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item, at = self.item[seed], np.repeat(hit, n)
        likely = (np.bincount(item, minlength=len(self.words)) >= self.need) & (np.bincount(item, self.rare[seed], len(self.words)) > 0)
        for i in np.flatnonzero(likely).tolist():
            own, need = np.sort(at[item == i]), self.need[i]
            span = math.ceil(self.size[i] * (3 - 2 * self.score))  # an alignment covers no more words of the text
            first = np.flatnonzero(own[need - 1:] - own[:len(own) - need + 1] <= span)
            if len(first):
                a, z = np.maximum(0, own[first + need - 1] - span), own[first] + span + 2
                new = np.flatnonzero(np.r_[True, a[1:] > z[:-1]])
                found += [(i, b, words[b:e]) for b, e in zip(a[new].tolist(), z[np.r_[new[1:] - 1, -1]].tolist())]
        return found

    def scored(self, todo: list[tuple[int, int, int, np.ndarray]]) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, score, end word) of the stretches (row, item, start, words) that reach the score.

        Stretches of similar size are aligned together, so a long one delays no short one.
        """
        todo = sorted(todo, key=lambda x: (len(x[3]), self.size[x[1]]))
        while todo:
            n = max(1, min(len(todo), CELLS // max(1, int(max(self.size[x[1]] for x in todo[:ALIGN])) * 8), ALIGN))
            while n > 1 and len(todo[n - 1][3]) > 2 * len(todo[0][3]) + 16:
                n //= 2
            some, todo = todo[:n], todo[n:]
            best, end = align([x[3] for x in some], [self.words[x[1]] for x in some])
            for (row, item, start, _), b, e in zip(some, best.tolist(), end.tolist()):
                if b >= self.score * MATCH * self.size[item]:
                    yield row, item, float(b / (MATCH * self.size[item])), start + e


def align(texts: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of each text against its item, and where in the text it ends.

    All pairs advance together, one text word at a time.  Gaps cost the same per
    word, so the best gap along an item is a running maximum.
    """
    t = np.full((len(texts), max(map(len, texts))), -1)
    q = np.full((len(items), max(map(len, items))), -2)
    for rows, given in ((t, texts), (q, items)):
        for row, words in zip(rows, given):
            row[:len(words)] = words
    slope = np.arange(q.shape[1]) * -GAP
    score, best, end = np.zeros(q.shape, int), np.zeros(len(q), int), np.zeros(len(q), int)
    for j in range(t.shape[1]):
        diagonal = np.c_[np.zeros(len(q), int), score[:, :-1]] + np.where(q == t[:, j:j + 1], MATCH, MISMATCH)
        score = np.maximum(np.maximum(diagonal, score + GAP), 0)
        score = np.maximum.accumulate(score + slope, axis=1) - slope
        top = score.max(1)
        end[top > best] = j + 1
        best = np.maximum(best, top)
    return best, end


def _seeds(docs: DataFrame, benchmark: DataFrame, score: float, block: int) -> Iterator[Seeds]:
    """The seeds of all items, block by block, with their rare pairs marked."""
    for items in text_blocks(benchmark.filter("item_id is not null"), "item_id", block):
        seeds = Seeds(items, score)

        def count(batches: Iterator[pa.RecordBatch], s=seeds) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(s.pair), np.int64)
            for b in batches:
                for t in b["text"]:
                    total[np.unique(s.find(t.as_py())[2])] += 1
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["seed", "docs"])

        total = np.zeros(len(seeds.pair), np.int64)
        for r in docs.select("text").mapInArrow(count, "seed long, docs long").groupBy("seed").agg(F.sum("docs")).toLocalIterator():
            total[r[0]] = r[1]
        seeds.mark_rare(total)
        yield seeds


def leaks(docs: DataFrame, benchmark: DataFrame, score: float = 0.5, block: int = BLOCK_CHARS) -> DataFrame:
    """Which documents hold a copy, exact or edited, of which test items.

    A first pass counts in how many documents each pair of neighbouring item words
    occurs.  A second one looks for texts with a rare pair of an item and enough
    others near it, and aligns that stretch with the item.  The score is that of the
    alignment over that of a perfect copy; every alignment that reaches `score` is
    found (see `Seeds`).

    The benchmark is taken in blocks of bounded size, each sent to all tasks, so
    documents are never shuffled.  Returns doc_id, item_id, score and end_word of
    the best alignment, where it reaches `score`; documents with one doc_id count as
    one.  Null and empty texts and items match nothing; items shorter than SHORT
    words are sought whole.
    """
    text, found = docs.select(F.col("doc_id").cast("long"), "text"), []
    for seeds in _seeds(docs, benchmark, score, block):
        def search(batches: Iterator[pa.RecordBatch], s=seeds) -> Iterator[pa.RecordBatch]:
            def hits(todo: list) -> pa.RecordBatch:
                rows = [(doc, s.ids[item], part, end) for doc, item, part, end in s.scored(todo)]
                return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

            todo = []
            for b in batches:
                for doc, t in zip(b["doc_id"], b["text"]):
                    todo += [(doc.as_py(), *r) for r in s.regions(t.as_py())]
                    if len(todo) >= ALIGN:
                        yield hits(todo)
                        todo = []
            yield hits(todo)

        names, kinds = ["doc_id", "item_id", "score", "end_word"], [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
        best = F.max(F.struct("score", -F.col("end_word"))).alias("b")
        found.append(stored(text.mapInArrow(search, "doc_id long, item_id long, score double, end_word long").groupBy("doc_id", "item_id").agg(best).select(
            "doc_id", "item_id", "b.score", (-F.col("b.col2")).alias("end_word")), "leaks"))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, score: float = 0.5, block: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no copy of a test item, with all their columns.

    Each row is judged by its own text where it is read, so null and repeated ids make no difference.
    """
    out = docs
    for seeds in _seeds(docs, benchmark, score, block):
        def clean(batches: Iterator[pa.RecordBatch], s=seeds) -> Iterator[pa.RecordBatch]:
            for b in batches:
                todo = [(row, *r) for row, t in enumerate(b[place]) for r in s.regions(t.as_py())]
                keep = np.ones(len(b), bool)
                keep[[row for row, *_ in s.scored(todo)]] = False
                yield b.filter(pa.array(keep))

        place = docs.columns.index("text")
        out = out.mapInArrow(clean, docs.schema)
    return out
