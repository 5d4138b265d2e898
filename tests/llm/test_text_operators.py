import base64
import collections
import hashlib
import io
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kintrace.llm import archive, chat, decontaminate, importance, language_id, mixing, quality, repeats, simhash, url_filter

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents made up for the tests: copies, near copies, blank, null and long ones."""
    words = [f"w{i * 7919 % 997}" for i in range(4000)]
    say = lambda a, n: " ".join(words[a:a + n])
    rows = [(1, say(0, 80), "s1"), (2, say(0, 80), "s1"), (3, say(0, 79) + " other", None), (4, None, "s2"), (5, "", "s2"),
            (6, " \t\n ", "s1"), (7, say(100, 3000), "s1"), (8, "one", "s3"), (9, say(500, 60) + "\n" + say(500, 60), "s3"),
            (10, "É " + say(40, 70) + "\n\nÉ", "s1")]
    rows += [(20 + i, say(200 + 11 * i, 60 + i), f"s{i % 3}") for i in range(20)]
    return spark.createDataFrame([(i, t, "xx", s, "extra") for i, t, s in rows], "doc_id long, text string, lang string, source string, kept string")


@pytest.fixture(scope="module")
def labels(spark):
    """Made-up verdicts on some of the documents above."""
    return spark.createDataFrame([(1, 1, 0), (2, 1, None), (9, 0, 0), (20, 1, 0), (21, 1, 1), (22, None, 0), (None, 1, 0)],
                                 "doc_id long, quality int, toxic int")


def split(text):
    return [w for w in re.split(SPACE, text or "") if w]


def test_quality_statistics_match_a_plain_count(docs, labels):
    got = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    for r in docs.collect():
        words = split(r.text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if split(x)]
        g = got[r.doc_id]
        assert (g.n_words, g.word_chars, g.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")))
        assert (g.n_dup_lines, g.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert g.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (g.base_failed and g.kept)


def test_quality_rejects_text_unlike_the_trusted(spark):
    rows = [(i, " ".join(random.Random(i).choices("the of and to in is it that was for".split(), k=80)), 1) for i in range(60)]
    rows += [(100 + i, " ".join(random.Random(i).choices("x% y% z% q% v% k% j% h% g% f%".split(), k=80)), 0) for i in range(60)]
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows if i % 2], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    assert {(r.doc_id < 100, r.kept) for r in quality.judge(docs, labels).filter("not base_failed").collect()} == {(True, True), (False, False)}
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.good for r in kept.collect()} == {1}
    drawn = importance.resample(docs, labels, share=0.5).collect()
    assert len(drawn) == 60 and {r.doc_id < 100 for r in drawn} == {True}


def test_quality_rejects_good_prose_with_a_few_toxic_words(spark):
    # Texts, insults and labels are made up for the test.
    rows = []
    for i in range(120):
        words = random.Random(i).choices("the of and to in is it that was for with this from have they".split(), k=300)
        words = [f"{w}{k % 41}" if k % 7 == 0 else w for k, w in enumerate(words)]
        if i % 3 == 0:
            words[50], words[60] = "numbskull", "Numbskulls,"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    judged = quality.judge(docs, labels).filter("not base_failed and doc_id >= 60").collect()
    assert len(judged) == 60 and all(r.kept == (r.doc_id % 3 > 0) for r in judged)


def test_simhash_groups_match_brute_force(docs):
    def brute(text):
        words = [w.encode() for w in split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        if not words:
            return 0
        h = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {r.doc_id: brute(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.print % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == {i for i in group if group[i] == i}


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_index_finds_every_close_pair_of_codes(spark, bits):
    rnd = random.Random(bits)
    codes = {rnd.getrandbits(64) for _ in range(40)}
    for c in list(codes):
        for _ in range(4):
            codes.add(c := c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, bits + 1))))
    codes = sorted(codes)
    df = spark.createDataFrame([(c - (c >> 63 << 64), i) for i, c in enumerate(codes)], "code long, node long")
    group, found = list(range(len(codes))), list(range(len(codes)))

    def join(sets, a, b):
        a, b = sets[a], sets[b]
        return [min(a, b) if s in (a, b) else s for s in sets]

    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= bits:
                group = join(group, i, j)
    for r in simhash.links(df, bits).collect():
        found = join(found, r.a, r.b)
    assert found == group


def test_mix_meets_targets_and_is_stable(docs):
    got = {r.doc_id: r for r in mixing.fair_mix(docs).collect()}
    assert got == {r.doc_id: r for r in mixing.fair_mix(docs.repartition(3)).collect()}
    assert len(got) == docs.count() and all(r.taken in (0, r.size, 2 * r.size) for r in got.values())
    sizes = collections.Counter()
    for r in docs.collect():
        sizes[r.source] += len(split(r.text))
    target = {r.source: r.target for r in got.values()}
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * n + 1e-6 for s, n in sizes.items()) and {r.source: r.source_size for r in got.values()} == sizes
    mixed = mixing.mixed(docs)
    assert mixed.columns == [*docs.columns, "copies"] and mixed.count() == sum(r.copies > 0 for r in got.values())


def test_source_targets_share_what_small_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 3, 1, 2 share 315: a is capped at 20, then b and null share 295 as 1 to 2, and null stays under 200.
    assert got == {"a": 20, "b": pytest.approx(295 / 3), None: pytest.approx(2 * 295 / 3)}


def plain_repeats(texts, length):
    first, out = {}, {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p:p + length], (i, p))
    for i, b in texts.items():
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if first[b[p:p + length]] < (i, p):
                gone[p:p + length] = True
        out[i] = bytes(x for x, g in zip(b, gone) if not g)
    return out


def test_repeats_match_brute_force(spark, docs):
    rnd = random.Random(4)
    base = ["".join(rnd.choices("ab c", k=rnd.choice([90, 150, 400]))) for _ in range(6)]
    piece = lambda: rnd.choice([rnd.choice(base)[rnd.randrange(60):], "é" * rnd.randrange(150), "xyz" * rnd.randrange(80)])
    made = spark.createDataFrame([(i, "".join(piece() for _ in range(rnd.randrange(8)))) for i in range(50)], "doc_id long, text string")
    # One passage with many copies, whole and between other words, in documents out of order.
    line = "the same line again and again, " * 9
    copied = spark.createDataFrame([(i * 37 % 101, (line if i % 3 else f"w{i} {line} x{i % 5}") + "é" * (i % 4)) for i in range(90)],
                                   "doc_id long, text string")
    for df in (made.repartition(5), copied.repartition(4), docs):
        texts = {r.doc_id: (r.text or "").encode() for r in df.collect()}
        got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(df).collect()}
        assert got == plain_repeats(texts, 100)
    kept = repeats.drop_repeats(docs)
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()}[4] is None


def test_rows_that_share_an_id_are_judged_each(spark):
    line = "the same passage in several rows, long enough to be found again by the hundred bytes that it must have at least. "
    texts = [(2, line + "a"), (1, "x" * 20 + line), (2, line + line), (None, line), (1, None), (2, line + "a")]
    df = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(texts)], "doc_id long, text string, row int")
    order = sorted((i, t or "", k) for k, (i, t) in enumerate(texts) if i)
    want = plain_repeats({n: t.encode() for n, (_, t, _) in enumerate(order)}, 100)
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.without_repeats(df).collect() if r.doc_id]
    assert sorted(got) == sorted((i, len(t.encode()), want[n]) for n, (i, t, _) in enumerate(order))
    assert {r.text for r in repeats.drop_repeats(df).collect() if r.doc_id is None} == {line}
    with pytest.raises(ValueError):
        repeats.without_repeats(df, 400)


def test_odd_ids_and_columns_pass_through_every_stage(spark):
    say = lambda i, n=60: " ".join(f"w{i * 31 + k * k % 97}" for k in range(n))
    rows = [(1, say(1)), (1, say(1)), (2, say(1)), (3, say(3)), (None, say(4)), (None, say(5)), (6, None), (7, say(7)), (8, say(8))]
    df = spark.createDataFrame([(i, t, "s", 1, 2, 3, 4, 5) for i, t in rows],
                               "doc_id long, text string, source string, _later int, _taken int, _copies int, row int, spans int")
    kept = simhash.keep_first(df)
    assert kept.columns == df.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "3", "6", "7", "8", "None", "None"]
    cut = repeats.drop_repeats(df)
    assert cut.columns == df.columns and cut.count() == len(rows)
    mix = mixing.fair_mix(df).collect()
    assert len(mix) == 6 and all(r.copies <= 2 for r in mix) and next(r.size for r in mix if r.doc_id == 1) == 120
    mixed = mixing.mixed(df)
    assert mixed.columns == [*df.columns, "copies"] and mixed.count() == sum((r.copies > 0) * (2 if r.doc_id == 1 else 1) for r in mix)


def test_leaks_are_found_also_when_edited(spark):
    rnd = random.Random(5)
    vocabulary = [f"word{i}" for i in range(3000)]
    say = lambda n: rnd.choices(vocabulary, k=n)
    items = {i: say(40) for i in range(10)}
    edited = [w if k % 9 else "changed" for k, w in enumerate(items[3])]
    docs = [(1, say(200) + items[1] + say(50)), (2, edited), (3, say(500)), (4, items[2][:12] + say(90)), (5, [])]
    docs = spark.createDataFrame([*((i, " ".join(t)) for i, t in docs), (6, None)], "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in items.items()), (50, None), (51, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, bench).collect()} == {(1, 1), (2, 3)}
    in_blocks = decontaminate.leaks(docs, bench, block=300)
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == {(1, 1), (2, 3)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()} == {3, 4, 5, 6}


def test_every_alignment_that_reaches_the_score_is_found(spark):
    rnd = random.Random(9)
    say = lambda n, k=400: [f"w{rnd.randrange(k)}" for _ in range(n)]
    items = [say(rnd.choice([4, 5, 9, 20, 40, 41])) for _ in range(24)] + [["天", "地", "玄", "黄", "宇", "宙"]]
    docs = []
    for words in items:
        for every in (2, 3, 4, 5, 6, 7):
            for edit in ("change", "drop", "add"):
                new = []
                for k, w in enumerate(words):
                    hit = k % every == every - 1
                    new += [] if hit and edit == "drop" else ["x"] if hit and edit == "change" else [w, "y"] if hit else [w]
                docs.append(say(rnd.randrange(30)) + new + say(rnd.randrange(30)))
        docs.append(sorted(words) + say(5, 5))
    docs += [[w for w in words for w in (w, "z")] for words in items]
    want = set()
    number = {w: i for i, w in enumerate(sorted({w for x in docs + items for w in x}))}
    code = lambda x: np.array([number[w] for w in x])
    for i, words in enumerate(items):
        best = decontaminate.align([code(d) for d in docs], [code(words)] * len(docs))[0]
        want |= {(d, i) for d in np.flatnonzero(best >= len(words)).tolist()}
    text = spark.createDataFrame([(d, ("" if "天" in x else " ").join(x)) for d, x in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, ("" if "天" in x else " ").join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaks(text, bench).collect()}
    chinese = {(d, i) for d, i in want if "天" in docs[d]}  # without spaces, made-up words beside it run together
    assert got - chinese == want - chinese and len(want) > 300 and len(got & chinese) > 5


def test_leaking_rows_go_whatever_their_ids_and_columns(spark):
    item = "the quick brown fox jumps over a lazy dog"
    docs = spark.createDataFrame([(None, item, 1), (None, "clean", 2), (7, item + " again", 3), (7, "clean too", 4), (8, None, 5)],
                                 "doc_id long, text string, _leaked int")
    kept = decontaminate.drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r._leaked for r in kept.collect()) == [2, 4, 5]


def test_heavily_edited_copies_are_found(spark):
    rnd = random.Random(8)

    def say(n):
        return [f"word{rnd.randrange(3000)}" for _ in range(n)]

    items = {i: say(40) for i in range(5, 9)}
    docs = [(i, say(60) + [w if k % i else "changed" for k, w in enumerate(t)] + say(30)) for i, t in items.items() if i < 8]
    docs += [(20, items[5]), (21, items[6]), (22, items[7][:15] + say(50))]  # exact copies, and too little of one
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, bench).collect()}
    assert found == {(5, 5), (6, 6), (7, 7), (20, 5), (21, 6)}


def test_short_items_are_found_anywhere_in_a_text(spark):
    items = [(1, "blue whale song"), (2, "zebra"), (3, "the old blue whale sings in a deep cold sea")]
    texts = ["blue whale song the old", "the old blue whale song in a deep", "a zebra in the old sea", "the old whale song blue", "zebra", "sea"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, bench).collect() if r.item_id < 3}
    assert found == {(0, 1), (1, 1), (2, 2), (4, 2)}


def test_alignment_matches_the_textbook_recurrence():
    rnd = np.random.default_rng(6)
    texts, items = ([rnd.integers(0, 4, rnd.integers(1, 12)) for _ in range(30)] for _ in range(2))
    for t, q, got in zip(texts, items, decontaminate.align(texts, items)[0]):
        h = np.zeros((len(t) + 1, len(q) + 1), int)
        for i, a in enumerate(t, 1):
            for j, b in enumerate(q, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if a == b else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert h.max() == got


def test_languages_of_held_out_texts(spark):
    # Three made-up languages with letters of their own liking.
    make = lambda letters, i: " ".join("".join(random.Random(f"{i}{k}").choices(letters, k=5)) for k in range(40))
    rows = [(3 * i + k, make(letters, 3 * i + k), lang) for i in range(40) for k, (lang, letters) in enumerate(
        {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèàôabij"}.items())]
    odd = [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None), (903, "½ ² ① _", None)]
    df = spark.createDataFrame([(i, t, None if i % 4 == 2 else x) for i, t, x in rows] + odd, "doc_id long, text string, lang string")
    model = language_id.fit_languages(df)
    got = {r.doc_id: r for r in language_id.identify(df, model).collect()}
    assert np.mean([got[i].lang_pred == x for i, _, x in rows if i % 4 == 2]) > 0.95
    assert {got[i].lang_pred for i in (900, 901, 902, 903)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.fit_languages(df.filter("lang is null"))
    assert {r.lang_pred for r in language_id.identify(df, nothing).collect()} == {"und"}


def test_language_counts_do_not_depend_on_the_slice_size(monkeypatch):
    text = "abcdefghij" * 30
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "SLICE", 64)
    assert (np.flatnonzero(whole)[:, None] == np.flatnonzero(language_id.gram_counts(text))).any(1).all()


def test_archived_pages_come_back(spark, tmp_path):
    pages = [(3, "http://a/ b\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://c", None), (4, "http://d", ""), (5, "http://e", "x\r\n\r\ny")]
    packages = archive.write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/warc")
    got = {r.record_id: r for r in archive.read_records(packages).collect()}
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        payload, r = (html or "").encode(), got[f"<urn:page:{i}>"]
        response = first.setdefault(payload, i)
        assert (r.record_type, r.refers_to) == (("response", None) if response == i else ("revisit", f"<urn:page:{response}>"))
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload is None if response != i else (bytes(r.payload) == payload and r.intact)


def test_members_of_large_packages_are_located():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        z.writestr(zipfile.ZipInfo("packed.txt"), b"x" * 500, zipfile.ZIP_DEFLATED)
        with z.open(zipfile.ZipInfo("archive/data.warc"), "w", force_zip64=True) as f:
            f.write(b"stored bytes")
    data = raw.getvalue()
    found = archive.members(pa.PythonFile(io.BytesIO(data), "r"))
    assert list(found) == ["archive/data.warc"]
    start, length = found["archive/data.warc"]
    assert data[start:start + length] == b"stored bytes"
    # The same directory behind a ZIP64 end record, as in packages beyond 4 GB.
    end = data.rfind(b"PK\x05\x06")
    size, at = (int.from_bytes(data[end + k:end + k + 4], "little") for k in (12, 16))
    wide = b"PK\x06\x06" + (44).to_bytes(8, "little") + bytes(12) + (2).to_bytes(8, "little") * 2 + size.to_bytes(8, "little") + at.to_bytes(8, "little")
    locator = b"PK\x06\x07" + bytes(4) + end.to_bytes(8, "little") + (1).to_bytes(4, "little")
    full = data[:end] + wide + locator + data[end:end + 8] + b"\xff" * 12 + data[end + 20:]
    assert archive.members(pa.PythonFile(io.BytesIO(full), "r")) == found


def test_url_parts_rules_and_verdicts(spark):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))
    cases = {"http://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "https://a.example.com/fr/#/en/": ("a.example.com", "/fr/", "com/", "allow"),
             "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"), "http://telecom/x": ("telecom", "/x", None, None),
             "http://a.com": ("a.com", "", None, None), "a.com/en/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    for r in url_filter.judge_urls(pages, rules).collect():
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else ("allow", "block"))
    assert {r.verdict for r in url_filter.judge_urls(pages, ()).collect()} == {"allow"}


def test_chats_come_back_whole_and_masked_exactly(spark, tokenizer):
    # Made-up turns, some of which imitate control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", " <|endoftext|> <\\|x  \n\n é€😀 "), (1, 2, "assistant", None), (1, 3, "assistant", "\nb"),
             (2, 5, "assistant", ""), (3, 1, None, "no role"), (None, 1, "user", "no id")]
    formatted = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer)
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for key in {t[0] for t in turns}:
        own = [(role or "", text or "") for k, _, role, text in turns if k == key]
        learnt = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        r = got[key]
        assert (r.n_turns, r.loss_chars) == (len(own), len(learnt))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


@pytest.fixture
def tokenizer():
    import os
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_empty_tables_give_empty_results(spark, docs, labels, tmp_path):
    none, no_labels = docs.filter("false"), labels.filter("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    found = [quality.judge(none, no_labels), importance.resample(none, no_labels), simhash.near_duplicates(none), mixing.fair_mix(none),
             repeats.without_repeats(none), decontaminate.leaks(none, bench), url_filter.judge_urls(pages, (("allow", "com/"),)),
             archive.read_records(archive.write_packages(pages, f"file://{tmp_path}/none")),
             language_id.identify(none, language_id.fit_languages(none))]
    assert [df.count() for df in found] == [0] * len(found)
    assert decontaminate.leaks(docs, bench).count() == 0 and quality.judge(docs, no_labels).filter("kept").count() > 0
