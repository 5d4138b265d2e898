"""Chat formatting: conversations as one text each, with token ids and an exact loss mask."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A part of a conversation is closed beyond this many characters, so that one endless conversation needs no more memory.
PART_CHARS = 1 << 20
FORMATTED = ("conv_id long, part int, last boolean, text string, input_ids array<int>, loss_mask array<boolean>, "
             "loss_starts array<int>, loss_ends array<int>")


def escape(text: str) -> str:
    """Breaks up every control string: `<|` becomes `<\\|`, and `<\\|` one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _mask(spans: list[tuple[int, int]], offsets: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted character spans, by binary search."""
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    at = np.searchsorted(starts, offsets[:, 0], "right") - 1
    return (at >= 0) & (offsets[:, 1] <= ends[at]) & (offsets[:, 1] > offsets[:, 0]) if len(starts) else np.zeros(len(offsets), bool)


def format_chats(chats: DataFrame, tokenizer: str, learn: str = "assistant", control: str = "<|endoftext|>") -> DataFrame:
    """Renders and encodes every conversation (conv_id, turn, role, text), and masks what to learn.

    A turn is `control`, role, `control`, text; a last `control` ends the
    conversation.  The tokenizer (a tokenizers JSON file) must have `control` as a
    special token that starts with `<|`: no token then crosses the border of a
    turn, and the mask covers the texts of role `learn` exactly.  Control strings
    inside roles and texts are escaped; `unescape` restores them.  Each text is
    encoded once, with offsets.

    A null role or text counts as empty; rows with equal turns are ordered by role
    and text.  Conversations stream through their task in order; one longer than
    PART_CHARS comes in several parts, cut between turns.  Returns conv_id, part,
    last, text, input_ids, loss_mask and the character spans under the mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, processors
        coder = Tokenizer.from_file(tokenizer)
        coder.post_processor = processors.ByteLevel(trim_offsets=False)

        def encoded(key: int | None, part: int, last: bool, turns: list[tuple[str, str]]) -> dict:
            pieces, spans, at = [], [], 0
            for role, text in turns:
                pieces += [control, escape(role), control, escape(text)]
                at += sum(map(len, pieces[-4:]))
                if role == learn and text:
                    spans.append((at - len(pieces[-1]), at))
            whole = "".join(pieces) + control * last
            code = coder.encode(whole, add_special_tokens=False)
            offsets = np.array(code.offsets, np.int64).reshape(-1, 2)
            mask = _mask(spans, offsets)
            # Tokens that share a character, as parts of its bytes, overlap; runs of touching tokens make a span.
            a, b = offsets[mask].T
            first = np.flatnonzero(np.r_[True, a[1:] > b[:-1]]) if len(a) else np.zeros(0, int)
            return {"conv_id": key, "part": part, "last": last, "text": whole, "input_ids": code.ids, "loss_mask": mask.tolist(),
                    "loss_starts": a[first].tolist(), "loss_ends": b[np.r_[first[1:] - 1, -1]].tolist() if len(a) else []}

        key, part, turns, size, ready = None, 0, [], 0, []
        for batch in batches:
            for k, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if turns and (k != key or size > PART_CHARS):
                    ready.append(encoded(key, part, k != key, turns))
                    part, turns, size = (part + 1 if k == key else 0), [], 0
                    if len(ready) >= 64 or len(ready[-1]["text"]) > PART_CHARS:
                        yield pa.RecordBatch.from_pylist(ready, schema)
                        ready = []
                key = k
                turns.append((role, text))
                size += len(text)
        if turns:
            ready.append(encoded(key, part, True, turns))
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    numbers = pa.list_(pa.int32())
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("last", pa.bool_()), ("text", pa.string()),
                        ("input_ids", numbers), ("loss_mask", pa.list_(pa.bool_())), ("loss_starts", numbers), ("loss_ends", numbers)])
    rows = chats.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame, control: str = "<|endoftext|>") -> DataFrame:
    """Digests of what formatted conversations hold, from their text and loss spans alone.

    Per conv_id: n_turns, turns_sha256 (role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (all text under the mask, unescaped) and
    formatted_chars.  `formatted` must come straight from `format_chats`, whose
    tasks hold the parts of a conversation in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh = lambda: [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
        state = fresh()
        for b in batches:
            out = []
            for key, last, text, starts, ends in zip(*(b[c].to_pylist() for c in ("conv_id", "last", "text", "loss_starts", "loss_ends"))):
                said = text.split(control)[1:2 * (text.count(control) // 2) + 1]
                for role, words in zip(said[::2], said[1::2]):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(words)}\n".encode())
                for a, z in zip(starts, ends):
                    learnt = unescape(text[a:z])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
                if last:
                    out.append((key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    state = fresh()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out))], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.select("conv_id", "last", "text", "loss_starts", "loss_ends").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
