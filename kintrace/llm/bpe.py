"""Byte-pair encoding and decoding of whole texts, exactly as a tokenizers file prescribes."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text that one task encodes at a time; longer texts are dealt out in parts.
PART = 1 << 16
# Bytes of an unsplit unit that are encoded at a time.
LEAF = 1 << 11
# Tokens on each side of a join that are encoded anew at first.
WINDOW = 8
# Texts encoded at a time.
BATCH = 256
# Words whose ids a task remembers.
REMEMBERED = 1 << 20
# White space and what follows it.  Splitting units never run from other characters into white space.  The four
# separators from 1C on are white space to Python, but not to tokenizers.
SPACE = r"[^\S\x1c-\x1f]"
WORDS = re.compile(rf"{SPACE}*[\S\x1c-\x1f]+|{SPACE}+")


class Words(dict):
    """Numbers words in the order in which they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Coder:
    """Encodes and decodes with a byte-level BPE file that has no normalizer, prefix space or post-processor."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        if rules["normalizer"] or rules["post_processor"] or rules["model"]["type"] != "BPE" or rules["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        rules |= {"truncation": None, "padding": None}
        self.tokenizer = Tokenizer.from_str(json.dumps(rules))
        self.added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.merges = Tokenizer.from_str(json.dumps(rules | {"pre_tokenizer": None, "added_tokens": []}))
        # Units are written in an alphabet with one character for each byte: itself where printable, else one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.bytes = [bytes(letter[c] for c in t) if all(c in letter for c in t) else t.encode() for t in self.names]
        self.length = np.array([len(b) for b in self.bytes])
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.start, self.size = Words(), array("i"), array("q"), array("q")

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text.  A word is encoded once, however often it occurs."""
        if len(self.words) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self.forget()
        number = self.words.__getitem__
        found = [np.fromiter(map(number, WORDS.findall(t)), np.int64) for t in texts]
        self.learn()
        word = np.concatenate([*found, np.zeros(0, np.int64)])
        size = np.array(self.size)[word]
        total = np.r_[0, np.cumsum(size)]
        place = np.repeat(np.array(self.start)[word] - total[:-1], size) + np.arange(total[-1])
        ends = total[np.r_[0, np.cumsum([len(f) for f in found])].astype(int)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(self.ids)[place]))

    def learn(self) -> None:
        """Encodes the new words.  Those that begin with white space and end otherwise go in a row: the tokenizer parts them again."""
        new, self.words.new = self.words.new, []
        if not new:
            return
        row = np.array([len(w) <= LEAF and w[0] in " \n\t\r" and not w[-1].isspace() for w in new])
        together = [w for w, r in zip(new, row) if r]
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(together)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum([len(w.encode()) for w in together])) + 1
        start, size = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        start[row], size[row] = len(self.ids) + np.r_[0, ends[:-1]][:len(ends)], np.diff(np.r_[0, ends])
        self.ids.frombytes(ids.tobytes())
        for i in np.flatnonzero(~row).tolist():
            own = self.unsplit(new[i]) if len(new[i]) > LEAF else self.tokenizer.encode(new[i], add_special_tokens=False).ids
            start[i], size[i] = len(self.ids), len(own)
            self.ids.extend(own)
        self.start.frombytes(start.tobytes())
        self.size.frombytes(size.tobytes())

    def unsplit(self, text: str) -> list[int]:
        """The ids of a long text without white space to cut it at."""
        return [i for kind, unit, _ in self.units(text) for i in ([self.added[unit]] if kind else self.tree(unit))]

    def units(self, text: str) -> Iterator[tuple[bool, str, int]]:
        """What the tokenizer splits a text into: whether it is an added token, the unit and where it ends."""
        at = 0
        for i, part in enumerate(re.split("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")", text) if self.added else [text]):
            if i % 2:
                yield True, part, at + len(part)
            else:
                for unit, (_, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                    yield False, unit, at + end
            at += len(part)

    def tree(self, unit: str) -> list[int]:
        """The ids of one unit: those of its halves, joined."""
        if len(unit) <= LEAF:
            return self.merges.encode(unit, add_special_tokens=False).ids
        half = LEAF << ((len(unit) - 1) // LEAF).bit_length() - 1
        return self.join(self.tree(unit[:half]), self.tree(unit[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two adjacent parts of a unit as one.

        A window around the join is encoded anew, and grows until it begins with the
        left side's own token and ends with the right side's.  Then all neighbouring
        tokens stand as they would if the two were encoded alone, and a sequence with
        that property is the encoding of the whole.
        """
        size = WINDOW
        while True:
            a, b = max(0, len(left) - size), min(size, len(right))
            middle = self.merges.encode("".join(self.names[i] for i in left[a:] + right[:b]), add_special_tokens=False).ids
            if (a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
                return left[:a] + middle + right[b:]
            size *= 2

    def joined(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of consecutive parts of one unit as one: neighbours join, level by level."""
        while len(parts) > 1:
            parts = [np.array(self.join(parts[i].tolist(), parts[i + 1].tolist()), np.int32) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]

    def parts(self, text: str) -> Iterator[tuple[bool, bool, str]]:
        """Cuts a text into parts that are encoded on their own.

        The cuts lie before white space, else between two units.  Only a unit longer
        than PART is cut itself.  Yields whether the part is a piece of such a unit
        (then in the alphabet of units), whether it goes on with the unit before, and
        the part.
        """
        sure = 3 + max(map(len, self.added), default=0)  # so near to the end, units may go on differently
        at = 0
        while len(text) - at > PART:
            window = text[at:at + PART]
            space = re.search(rf"{SPACE}[\S\x1c-\x1f]", window[::-1])
            if space:
                cut = at + PART - space.start() - 1
            else:
                while True:
                    last = at + len(window) == len(text)
                    units = [(added, unit, e) for added, unit, e in self.units(window) if last or e < len(window) - sure]
                    if units:
                        break
                    window = text[at:at + 2 * len(window)]
                cut = at + units[-1][2]
                if len(window) > PART and not units[0][0]:
                    for i in range(0, len(units[0][1]), PART):
                        yield True, i > 0, units[0][1][i:i + PART]
                    at += units[0][2]
                    continue
            yield False, False, text[at:cut]
            at = cut
        yield False, False, text[at:]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and input_ids (array<int>) of every row of `docs` (doc_id, text).

    `tokenizer` is the path of a tokenizers file (byte-level BPE).  The ids are those
    that the tokenizers library gives without special tokens around the text; the
    strings of added tokens inside a text become those tokens.

    Texts longer than PART are cut into parts, which tasks encode side by side; then
    each text's parts come together.  A unit that the tokenizer does not split, such
    as a long run of letters, is encoded in halves (see `Coder.join`).  A null text
    counts as empty and has no ids.  Every row is encoded on its own, so null and
    repeated ids come back as they are.
    """
    key = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("goes_on", pa.bool_())])
    names = ["row", "doc_id", "part", "goes_on", "input_ids"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(tokenizer)
        for b in batches:
            for at in range(0, len(b), BATCH):
                some = b.slice(at, BATCH)
                yield pa.RecordBatch.from_arrays([some["doc_id"], coder.encode(some["text"].to_pylist())], ["doc_id", "input_ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(tokenizer)
        for b in batches:
            for row, doc, text in zip(b["row"], b["doc_id"], b["text"]):
                for i, (unit, goes_on, part) in enumerate(coder.parts(text.as_py())):
                    head = pa.RecordBatch.from_pylist([{"row": row.as_py(), "doc_id": doc.as_py(), "part": i, "goes_on": goes_on}], key)
                    yield pa.RecordBatch.from_arrays([*head.columns, pa.array([unit]), pa.array([part])], [*names[:4], "unit", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(tokenizer)
        for b in batches:
            for i in range(len(b)):
                part, text = b.slice(i, 1), b["text"][i].as_py()
                ids = pa.array([coder.tree(text)], pa.list_(pa.int32())) if b["unit"][i].as_py() else coder.encode([text])
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names[:4]), ids], names)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, last, doc, held = Coder(tokenizer), None, None, []

        def whole() -> pa.RecordBatch:
            ids = np.concatenate([coder.joined(parts) for parts in held])
            return pa.RecordBatch.from_arrays([pa.array([doc], pa.int64()), pa.array([ids], pa.list_(pa.int32()))], ["doc_id", "input_ids"])

        for b in batches:
            for row, own, goes_on, ids in zip(b["row"].to_pylist(), b["doc_id"].to_pylist(), b["goes_on"].to_pylist(), b["input_ids"]):
                if held and row != last:
                    yield whole()
                    held = []
                last, doc = row, own
                held[-1:] = [[*held[-1], ids.values.to_numpy()]] if goes_on else [*held[-1:], [ids.values.to_numpy()]]
        if held:
            yield whole()

    long = (rows.filter(F.length("text") > PART).mapInArrow(cut, "row long, doc_id long, part int, goes_on boolean, unit boolean, text string")
            .repartition("row", "part").mapInArrow(encode, "row long, doc_id long, part int, goes_on boolean, input_ids array<int>")
            .repartition("row").sortWithinPartitions("row", "part").mapInArrow(unite, "doc_id long, input_ids array<int>"))
    return rows.filter(F.length("text") <= PART).select("doc_id", "text").mapInArrow(short, "doc_id long, input_ids array<int>").unionByName(long)


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, input_ids and the text that the ids stand for, added tokens included, of every row of `encoded`.

    Bytes that are no UTF-8 become U+FFFD.  Null ids count as none, and give an empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(tokenizer)
        for b in batches:
            for at in range(0, len(b), BATCH):
                some = b.slice(at, BATCH)
                texts = [coder.decode(i.as_py() or []) for i in some["input_ids"]]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], ["doc_id", "input_ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "input_ids").mapInArrow(decode, "doc_id long, input_ids array<int>, text string")


def id_digests(encoded: DataFrame) -> DataFrame:
    """Adds n_tokens and ids_sha256, the hex digest of the ids as little-endian 32-bit numbers, and drops the ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [i.values.to_numpy().astype("<u4") if i.is_valid else np.zeros(0, "<u4") for i in b["input_ids"]]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in others), pa.array([len(i) for i in ids], pa.int64()),
                                              pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids], pa.string())], [*others, "n_tokens", "ids_sha256"])

    others = [c for c in encoded.columns if c != "input_ids"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "input_ids")
    return encoded.mapInArrow(digest, f"{kept}, n_tokens long, ids_sha256 string")
