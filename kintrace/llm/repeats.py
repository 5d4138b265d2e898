"""Removal of long byte strings that occur earlier in the corpus, by sorting the suffixes of the stretches that can hold them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kintrace.llm.common import numbered

# Bytes of the strings by which suffixes from different texts are brought together.
GRAM = 24
# Bytes of text whose anchors are sought at a time, and stretches merged at a time (more where one anchor has more).
SLICE = 1 << 20
STRETCHES = 1 << 15
# Slots in which a task remembers anchors that it has sent.
SLOTS = 1 << 20
# Stretches that a task remembers to recognise copies of them.
REMEMBERED = 1 << 16
# Documents that can repeat anything.
COMPARED = "doc_id is not null and octet_length(text) >= 1"
FAR = np.iinfo(np.int64).max
# Marks the place of an anchor that is known to recur.
KNOWN = np.iinfo(np.int64).min


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts the `length`-byte windows of a text into runs that share an anchor.

    A window's anchor is its GRAM-byte string with the smallest hash, the leftmost
    of equals, so equal windows have equal anchors at equal places.  Returns per
    run the anchor's hash and position, the first window's start and their number.
    """
    width, parts = length - GRAM + 1, []
    for at in range(0, len(text) - length + 1, SLICE):
        piece = text[at:at + SLICE + length - 1]
        n = len(piece) - GRAM + 1
        word = np.ndarray((len(piece) - 7,), "<u8", piece, strides=(1,))
        h = word[:n] * np.uint64(0x9E3779B97F4A7C15)
        for i in range(8, GRAM, 8):
            h ^= h >> np.uint64(29)
            h += word[i:i + n]
            h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(31)
        least, span = (h & ~np.uint64(SLICE * 2 - 1)) | np.arange(n, dtype=np.uint64), 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & np.uint64(SLICE * 2 - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        parts.append((h[place[first]].view(np.int64), place[first] + at, first + at, np.diff(np.r_[first, len(place)])))
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (empty,) * 4


def merge(key: np.ndarray, doc: np.ndarray, place: np.ndarray, start: np.ndarray, count: np.ndarray, texts: list[bytes],
          length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Finds windows that occur earlier, by merging the suffixes of all stretches with one anchor.

    The stretches lie aligned at their anchors and begin interleaved as they came,
    text after text.  As when two Burrows-Wheeler transforms are merged, each round
    takes the symbol before every suffix and refines the interleave by a stable sort
    on it, from the last column to the first.  Beside the order goes the column at
    which neighbours differ first, which gives their common prefix; neighbours that
    share `length` symbols form a repeated interval, whose earliest suffix stays.
    `key` is sorted.  Returns doc, first byte and end of the repeated bytes.
    """
    n, base = len(key), length - GRAM
    left = base - (place - start)
    size = count + length - 1
    symbols = np.zeros((base + length, n), np.uint16)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size - left, size)
    symbols[column, np.repeat(np.arange(n), size)] = flat.astype(np.uint16) + 1  # 0 where a stretch has no text
    by_place, early = np.lexsort((place, doc)), np.empty(n, np.int64)
    d, p = doc[by_place], place[by_place]
    early[by_place] = np.cumsum(np.r_[False, (d[1:] != d[:-1]) | (p[1:] != p[:-1])])
    group = np.cumsum(np.r_[False, key[1:] != key[:-1]])
    order = np.arange(n)
    differ = np.where(np.r_[True, group[1:] != group[:-1]], -1, FAR)  # column of the first difference from the suffix before
    again = np.zeros((base + 1, n), bool)
    for column in range(base + length - 1, -1, -1):
        symbol = group * 257 + symbols[column, order]
        if (symbol[1:] != symbol[:-1]).sum() != group[-1]:
            to = np.argsort(symbol, kind="stable")
            symbol, order = symbol[to], order[to]
            low, high = to[:-1] + 1, to[1:]
            split = symbol[1:] != symbol[:-1]
            new = differ[high]
            apart = np.flatnonzero(~split & (low != high))
            if len(apart):
                ends = np.stack([low[apart], high[apart] + 1], 1).ravel()
                new[apart] = np.minimum.reduceat(np.r_[differ, FAR], ends)[::2]
            new[split] = np.where(group[1:][split] != group[:-1][split], -1, column)
            differ = np.r_[-1, new]
        if column <= base:
            here = (column >= left[order]) & (column < (left + count)[order])
            head = differ < column + length
            run = np.cumsum(head) - 1
            when = np.where(here, early[order], FAR)
            again[column, order] = here & (when != np.minimum.reduceat(when, np.flatnonzero(head))[run])
    edge = np.diff(np.pad(again.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    (row, a), b = np.nonzero(edge == 1), np.nonzero(edge == -1)[1]
    shift = (start - left)[row]
    return doc[row], shift + a, shift + b + length - 1


def copies(seen: dict[bytes, tuple[int, int]], doc: list[int], run: list[int], parts: list[bytes]) -> np.ndarray:
    """Marks stretches of which `seen` has an equal one at an earlier place, and remembers the others.

    Every window of a marked stretch is a repeat, and the copy that stays speaks
    for it, so it need not be merged.  `seen` forgets when it grows large; that
    only leaves more to merge.
    """
    later = np.zeros(len(parts), bool)
    for i, (part, *at) in enumerate(zip(parts, doc, run)):
        at = tuple(at)
        first = seen.setdefault(part, at)
        later[i] = first < at
        if at < first:
            seen[part] = at
    if len(seen) > REMEMBERED:
        seen.clear()
    return later


def united(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans in order, those that touch or overlap as one."""
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
    return first[new], end[np.r_[new[1:] - 1, -1]]


def _texts(docs: DataFrame) -> DataFrame:
    """The texts to compare.  Every join starts from this same plan, so Spark shuffles the texts only once."""
    return docs.filter(COMPARED).select("doc_id", F.col("text").cast("binary").alias("text"))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id and spans (array of first byte and end) of bytes in strings that occur earlier.

    Three steps: anchors that occur once drop out; the stretches around the others
    meet by anchor; each task merges their suffixes.  Stretches are at most twice
    `length` long, so no text travels whole to the merge.  Of equal stretches only
    the first goes on, both before and after they are dealt by anchor, so a passage
    with very many copies is a few rows in the task that merges it.  Likewise an
    anchor that a task has sent from two texts is known to recur: from then on its
    rows are dealt by document, and a very common one fills no task.  No two rows
    may share a doc_id.
    """
    if not GRAM <= length <= GRAM + 254:
        raise ValueError(f"strings of {GRAM} to {GRAM + 254} bytes can be sought, not of {length}")
    text = _texts(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        for b in batches:
            for doc, t in zip(b["doc_id"], b["text"]):
                key, place, start, count = anchors(t.as_py(), length)
                if len(key):
                    run = place << 16 | (place - start) << 8 | count
                    slot = key & (SLOTS - 1)
                    run[twice[slot] == key] |= KNOWN
                    again = once[slot] == key
                    twice[slot[again]] = key[again]
                    once[slot] = key
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.full(len(key), doc.as_py())), pa.array(run)],
                                                     ["key", "doc_id", "run"])

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, matched = None, False  # the last row waits for the next batch
        for b in batches:
            known = b["run"].to_numpy() < 0
            some = b.filter(pa.array(known))
            yield pa.RecordBatch.from_arrays([some["key"], some["doc_id"], pa.array(some["run"].to_numpy() & ~KNOWN)], ["key", "doc_id", "run"])
            b = b.filter(pa.array(~known))
            if not len(b):
                continue
            t = pa.Table.from_batches([b] if last is None else [last, b]).combine_chunks()
            key = t["key"].to_numpy()
            same = key[1:] == key[:-1]
            keep = np.r_[matched, same] | np.r_[same, False]
            yield from t.slice(0, len(t) - 1).filter(pa.array(keep[:-1])).to_batches()
            last, matched = t.slice(len(t) - 1).to_batches()[0], bool(keep[-1])
        if matched:
            yield last

    found = text.mapInArrow(find, "key long, doc_id long, run long")
    deal = F.when(F.col("run") < 0, F.col("doc_id")).otherwise(F.col("key"))
    shared = found.repartition(deal).sortWithinPartitions("key").mapInArrow(common, "key long, doc_id long, run long")
    runs = shared.groupBy("doc_id").agg(F.collect_set(F.struct("key", "run")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for b in batches:
            for doc, t, found in zip(b["doc_id"], b["text"], b["runs"]):
                key, run = (found.values.field(i).to_numpy() for i in (0, 1))
                start, raw, doc = (run >> 16) - (run >> 8 & 255), t.as_py(), doc.as_py()
                end = start + (run & 255) + length - 1
                parts = [raw[a:z] for a, z in zip(start.tolist(), end.tolist())]
                later = copies(seen, [doc] * len(run), run.tolist(), parts)
                if later.any():  # repeats already; they travel along without text, dealt by document
                    first, end = united(start[later], end[later])
                    key, run = np.r_[key[~later], np.full(len(first), doc)], np.r_[run[~later], first << 32 | end]
                    parts = [p for p, x in zip(parts, later) if not x] + [None] * len(first)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.full(len(key), doc)), pa.array(run),
                                                  pa.array(parts, pa.binary())], ["key", "doc_id", "run", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(doc: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, first, end)], ["doc_id", "first", "end"])

        def spans(t: pa.Table) -> pa.RecordBatch:
            key, doc, run = (t[c].to_numpy() for c in ("key", "doc_id", "run"))
            place = run >> 16
            return batch(*merge(key, doc, place, place - (run >> 8 & 255), run & 255, t["part"].to_pylist(), length))

        held, rows, seen = [], 0, {}
        for b in batches:
            known = b["part"].is_null().to_numpy(zero_copy_only=False)
            doc, run = (b[c].to_numpy() for c in ("doc_id", "run"))
            yield batch(doc[known], run[known] >> 32, run[known] & 0xFFFFFFFF)
            b, doc, run = b.filter(pa.array(~known)), doc[~known], run[~known]
            later = copies(seen, doc.tolist(), run.tolist(), b["part"].to_pylist())
            start = (run >> 16) - (run >> 8 & 255)
            yield batch(doc[later], start[later], (start + (run & 255) + length - 1)[later])
            b = b.filter(pa.array(~later))
            held.append(b)
            rows += b.num_rows
            if rows >= STRETCHES:
                t = pa.Table.from_batches(held)
                done = int(np.searchsorted(t["key"].to_numpy(), t["key"][-1].as_py()))  # the last anchor may go on
                if done:
                    yield spans(t.slice(0, done))
                held, rows = t.slice(done).to_batches(), len(t) - done
        if rows:
            yield spans(pa.Table.from_batches(held))

    stretches = text.join(runs, "doc_id").mapInArrow(cut, "key long, doc_id long, run long, part binary")
    spans = (stretches.repartition("key").sortWithinPartitions("key", "doc_id", "run").mapInArrow(search, "doc_id long, first long, end long")
             .groupBy("doc_id").agg(F.collect_set(F.struct("first", "end")).alias("spans")))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for found in b["spans"]:
                first, end = united(*(found.values.field(i).to_numpy() for i in (0, 1)))
                out.append([{"first": f, "end": e} for f, e in zip(first.tolist(), end.tolist())])
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                                             ["doc_id", "spans"])

    return spans.mapInArrow(unite, "doc_id long, spans array<struct<first: long, end: long>>")


def _kept(text: Column, spans: Column) -> Column:
    """The bytes of `text` outside the sorted, separate `spans`."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s.end))
    ends = F.concat(F.transform(spans, lambda s: s.first), F.array(F.octet_length(text).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(spans.isNull(), text).otherwise(F.aggregate(pieces, F.lit(b""), lambda a, b: F.concat(a, b)))


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a doc_id that no two rows share, in the order of their own ids.

    Only if ids repeat are the rows put in order and numbered, those of one id by
    text; their own ids are then in `_own`.
    """
    if docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    ordered = numbered(docs.withColumn("_any", F.monotonically_increasing_id()), ["doc_id", "text", "_any"], "_at").drop("_any")
    return ordered.withColumnRenamed("doc_id", "_own").withColumn("doc_id", F.when(F.col("_own").isNotNull(), F.col("_at"))).drop("_at")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document's bytes without those in `length`-byte strings that start earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same one;
    strings may overlap, and all are judged on the texts as given.  Returns doc_id,
    n_bytes, spans (removed, sorted; null if none) and kept (binary).  A null text
    is empty.  Every row is a document; those that share a doc_id follow each other
    by text.  Documents without a doc_id keep their text and make no other text a repeat.
    """
    rows = _numbered(docs.select("doc_id", "text"))
    found = _texts(rows).join(repeated_spans(rows, length), "doc_id", "left")
    if "_own" in rows.columns:
        found = found.join(rows.select("doc_id", "_own"), "doc_id").drop("doc_id").withColumnRenamed("_own", "doc_id")
    others = docs.filter(f"not coalesce({COMPARED}, false)").select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return found.unionByName(others, allowMissingColumns=True).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "spans", _kept(F.col("text"), F.col("spans")).alias("kept"))


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The documents, with all their columns, without repeated strings in `text`.

    Characters of which a repeat covers only some bytes go as a whole; texts that
    repeat nothing stay as they are.
    """
    rows = _numbered(docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"))
    d = rows.select("row", "doc_id").join(repeated_spans(rows, length).withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left")
    valid = F.replace(F.make_valid_utf8(_kept(F.col("row.text").cast("binary"), F.col("spans")).cast("string")), F.lit("\ufffd"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(valid)
    return d.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
