"""Near-duplicate documents by SimHash fingerprints in a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kintrace.llm.common import stored
from kintrace.operators.graph import connected_components

# Shingles hashed at a time, so that a very long text needs no more memory than this allows.
SLICE = 1 << 16
# Children per index node, and node pairs compared at a time.
FAN = 8
PAIRS = 1 << 20


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words.

    A-Z is lower-cased; words end at ASCII white space.  Bit i is set if it is set
    in more than half of the shingles' XXH64 values, repeated shingles included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(line == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(line)]
    k = min(shingle, len(words))
    n, raw, votes, digest = len(words) - k + 1, line.tobytes(), np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, SLICE):
        spans = zip(starts[at:min(at + SLICE, n)].tolist(), ends[at + k - 1:min(at + SLICE, n) + k - 1].tolist())
        hashes = np.array([digest(raw[a:b], seed) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and print (signed 64-bit SimHash) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, print long")


def gray_rank(code: Column) -> Column:
    """Position of a code in the Gray sequence, as a signed number that sorts like the unsigned one."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def _masks(bits: int) -> list[int]:
    """Bit masks of which any two codes within `bits` differing bits share one in full.

    `bits` + 1 blocks leave one block without a difference; its complement is cut
    into `bits` + 1 blocks again, so that a mask covers more bits and few codes meet.
    """
    def cut(places: list[int]) -> list[list[int]]:
        return [places[i * len(places) // (bits + 1):(i + 1) * len(places) // (bits + 1)] for i in range(bits + 1)]

    masks = []
    for block in cut(list(range(64))):
        for part in cut([i for i in range(64) if i not in block]):
            mask = sum(1 << i for i in block + part)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


class GrayIndex:
    """A hierarchy over codes in Gray order, one root per group of equal keys.

    Neighbours in Gray order share most bits.  A node holds the bits that all
    codes under it share (`mask`) and their values (`code`); differences within
    them hold for every code below, so a search drops whole groups at once.
    """

    def __init__(self, keys: np.ndarray, codes: np.ndarray) -> None:
        new = np.r_[True, keys[1:] != keys[:-1]]
        group = np.cumsum(new) - 1
        within = np.arange(len(keys)) - np.flatnonzero(new)[group]
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        self.levels = [(codes, np.full(len(codes), full), np.arange(len(codes) + 1))]
        while len(codes) > group[-1] + 1:
            within = within // FAN
            first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (within[1:] != within[:-1])])
            sizes = np.diff(np.r_[first, len(codes)])
            _, mask, _ = self.levels[-1]
            same = ~np.bitwise_or.reduceat(codes ^ np.repeat(codes[first], sizes), first) & np.bitwise_and.reduceat(mask, first)
            codes, group, within = codes[first], group[first], within[first]
            self.levels.append((codes, same, np.r_[first, first[-1] + sizes[-1]]))

    def close(self, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all code pairs of one key within `bits` differing bits, block by block."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        todo = [(top, roots, roots)]
        while todo:
            level, a, b = todo.pop()
            code, mask, child = self.levels[level]
            near = np.bitwise_count((code[a] ^ code[b]) & mask[a] & mask[b]) <= bits
            a, b = a[near], b[near]
            if level == 0:
                yield a[a < b], b[a < b]
                continue
            na, nb = (child[x + 1] - child[x] for x in (a, b))
            for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(np.cumsum(na * nb) // PAIRS)) + 1):
                if len(part):
                    n = (na * nb)[part]
                    which = np.repeat(part, n)
                    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    x, y = child[a[which]] + at // nb[which], child[b[which]] + at % nb[which]
                    todo.append((level - 1, x[x <= y], y[x <= y]))


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the sets of a and b; label holds every element's set as its smallest position."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up
    return label


def links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all codes within `bits` differing bits.

    `prints` has one row (code, node) per distinct code.  Codes meet under every
    mask whose bits they share; each task searches its groups by GrayIndex and
    returns a star per connected set instead of all its pairs.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(bits))])
    rows = (prints.select(F.explode(keys).alias("key"), "code", "node").repartition("key")
            .sortWithinPartitions("key", gray_rank(F.col("code"))))

    def search(t: pa.Table) -> pa.RecordBatch:
        key, code, node = (t[c].to_numpy() for c in ("key", "code", "node"))
        twin = np.r_[False, key[1:] == key[:-1]]
        some = twin | np.r_[twin[1:], False]
        key, code, node = key[some], code[some].view(np.uint64), node[some]
        label = np.arange(len(key))
        if len(key):
            for a, b in GrayIndex(key, code).close(bits):
                label = _join(label, a, b)
        linked = label != np.arange(len(key))
        return pa.RecordBatch.from_arrays([pa.array(node[label[linked]]), pa.array(node[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in batches:
            t = pa.Table.from_batches([b])
            t = t if rest is None else pa.concat_tables([rest, t])
            key = t["key"].to_numpy()
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on in the next batch
            rest = t.slice(done)
            if done:
                yield search(t.slice(0, done))
        if rest is not None and len(rest):
            yield search(rest)

    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked by steps of at most `bits` bits.

    Returns doc_id, print and component_id, the smallest doc_id of the group.  Null
    and blank texts have print 0 and are grouped like any other; an empty table
    gives an empty result.  Copies share a print, and only distinct prints are searched.
    """
    d = stored(fingerprints(docs, shingle), "prints")
    distinct = d.groupBy(F.col("print").alias("code")).agg(F.min("doc_id").alias("node")).filter("node is not null")
    distinct = stored(distinct, "codes")
    found = connected_components(links(distinct, bits), (), "a", "b")
    named = distinct.join(found, "node", "left").select(
        F.col("code").alias("print"), F.coalesce("label", "node").alias("component_id"))
    return d.join(named, "print", "left").select("doc_id", "print", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The documents with the smallest doc_id of each group of near duplicates, with all their columns.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    later = near_duplicates(docs, shingle, bits).filter("doc_id != component_id").select("doc_id")
    return docs.alias("d").join(later.alias("later"), F.col("d.doc_id") == F.col("later.doc_id"), "left_anti")
