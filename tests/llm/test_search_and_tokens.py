"""Ranked search against a plain count over all documents; token ids against the tokenizers library itself."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from kintrace.llm import bpe, queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, k):
    fold = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(t or "")]
    having = [(i, collections.Counter(fold(t))) for i, t in docs if fold(t)]
    n, words = len(having), sum(c.total() for _, c in having)
    df = collections.Counter(w for _, c in having for w in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in having:
            m = 75 + 25 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m)) for w in fold(text) if c[w])
            if score and doc is not None:
                found.append((-score, doc))
        out += [(item, r, doc, -score) for r, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [search.BLOCK_CHARS, 100])
def test_ranking_matches_a_plain_count(spark, block):
    rnd = random.Random(11)
    words = [f"w{int(rnd.paretovariate(0.6)) % 500}" for _ in range(9000)] + ["É", "é", "日本", "Ab", "aB"] * 20
    rnd.shuffle(words)
    docs = [(i, rnd.choice([" ", "-", "\n"]).join(rnd.choices(words, k=int(rnd.paretovariate(0.7)) % 300))) for i in range(700)]
    docs += [(i + 1000, docs[7][1]) for i in range(60)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "..."), (None, docs[3][1]), (3, docs[3][1])]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randrange(30)))) for i in range(12)]
    items += [(50, docs[7][1]), (51, None), (52, ""), (53, "nowhere"), (None, "AB w1 w1"), (50, "w2")]
    d = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, n string").repartition(3)
    q = spark.createDataFrame(items, "item_id long, text string")
    got = search.rank_documents(d, q, 10, block).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got), key=repr) == plain_ranking(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(docs, items.filter("false")).count() == 0
    assert search.rank_documents(docs.filter("false"), items).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, "byte_bpe_50k.json")


def odd_texts(n):
    """Made-up texts: runs without a break, control strings, whole and broken, and characters beyond ASCII."""
    rnd = random.Random(13)
    kinds = ["ab", "a", "the in", "xyz'sre!", "日本語、a", "=-", "\n ", "<|endoftext|> a'", "aé1 \x1c\t"]
    for _ in range(n):
        kind, breaks = rnd.choice(kinds), rnd.choice([0, 0.05])
        yield "".join(rnd.choice([kind, "<|endoftext|>"[rnd.randrange(12):], "'re"]) if rnd.random() < breaks else rnd.choice(kind)
                      for _ in range(rnd.randrange(900)))


def test_halves_join_to_the_encoding_of_the_whole(tokenizer, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(bpe, "LEAF", 64)
    monkeypatch.setattr(bpe, "PART", 256)
    plain, coder, pieces = Tokenizer.from_file(tokenizer), bpe.Coder(tokenizer), 0
    for text in odd_texts(800):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert coder.encode([text]).to_pylist() == [ids] and coder.decode(ids) == plain.decode(ids, skip_special_tokens=False) == text
        held = []
        for unit, goes_on, part in coder.parts(text):
            own = np.array(coder.tree(part) if unit else coder.encode([part]).to_pylist()[0], np.int32)
            held[-1:] = [[*held[-1], own]] if goes_on else [*held[-1:], [own]]
            pieces += goes_on
        assert np.concatenate([coder.joined(h) for h in held]).tolist() == ids
    assert pieces > 20


def test_texts_are_encoded_and_decoded_as_by_the_library(spark, tokenizer, monkeypatch, tmp_path):
    from tokenizers import Tokenizer
    monkeypatch.setattr(bpe, "PART", 300)
    plain = Tokenizer.from_file(tokenizer)
    texts = [*odd_texts(60), None, "", "x" * 5000, "word " * 900]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (1, "same id", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for i, t, _ in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    got = queries.token_round_trip(spark, str(tmp_path), tokenizer).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    lone = spark.createDataFrame([(1, [200, 30]), (2, None), (3, [])], "doc_id long, input_ids array<int>")
    assert {r.doc_id: r.text for r in bpe.decode_texts(lone, tokenizer).collect()} == {1: plain.decode([200, 30]), 2: "", 3: ""}
