"""Quality rules: text statistics, a hashed n-gram log-likelihood ratio, and the most toxic stretch of a text."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kintrace.llm.common import stored, word_array

# Hash buckets of the two multinomials; the table of weights has one double per bucket (1 MB).
BUCKETS = 1 << 17
# Pseudo-counts per bucket: a bucket needs about this much evidence before it counts for or against a text.
PRIOR = 5.0
# At most so many labelled documents train the trusted-text model and set the threshold.
LABELLED = 20_000
# Bits that hold a word's place in its text; no text has more words.
PLACE_BITS = 30
PLACES = (1 << PLACE_BITS) - 1
# Words count as toxic by their first letters, so that inflected forms and compounds count together.
STEM = 5
# Log ratio from which a word beginning counts as toxic, and what every word takes off the sum of a stretch.
TOXIC, FADE = 1.0, 0.05


def word_hashes(words: Column) -> Column:
    """One hash per word; pairs and windows of words are hashed from these, so each word's letters are read once."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _bucket(h: Column) -> Column:
    return h.bitwiseAND(BUCKETS - 1).cast("int")


def _pair(hashes: Column, h: Column, i: Column) -> Column:
    """Bucket of the word pair that begins with the word `i`, whose hash is `h`."""
    return _bucket(F.xxhash64(h, F.get(hashes, i + 1)))


def _grams(hashes: Column) -> Column:
    """Buckets of the single words and word pairs of a text."""
    firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.concat(F.transform(hashes, _bucket), F.transform(firsts, lambda h, i: _pair(hashes, h, i)))


def labelled_sample(labels: DataFrame, limit: int = LABELLED) -> DataFrame:
    """At most `limit` labelled documents, chosen by a hash of their id: (doc_id, trusted).

    Trusted documents have quality 1 and are not toxic; the others have quality 0.
    """
    trusted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return (labels.select("doc_id", F.when(trusted, True).when(F.col("quality") == 0, False).alias("trusted"))
            .filter("doc_id is not null and trusted is not null").groupBy("doc_id").agg(F.min("trusted").alias("trusted"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


@dataclass(frozen=True)
class TextModel:
    """Log ratio of trusted to raw text per n-gram bucket, and the labelled documents behind it.

    `weights` names a session variable that holds the array, so it enters every
    plan as one constant, and no document row carries it.
    """

    weights: str
    sample: DataFrame

    def score(self, hashes: str) -> Column:
        """Mean log-likelihood ratio per n-gram of the column `hashes` (one per word); 0 without words."""
        w, h = F.expr(self.weights), F.col(hashes)
        pair = lambda x, i: F.when(i + 1 < F.size(h), F.get(w, _pair(h, x, i))).otherwise(0.0)
        total = F.aggregate(F.transform(h, lambda x, i: F.get(w, _bucket(x)) + pair(x, i)), F.lit(0.0), lambda acc, x: acc + x)
        return F.coalesce(F.try_divide(total, F.greatest(2 * F.size(h) - 1, F.lit(0))), F.lit(0.0))


def _variable(model: DataFrame) -> str:
    """Names a new session variable that holds the array `w` of the only row of `model`."""
    name = f"text_model_{uuid.uuid4().hex}"
    model.sparkSession.sql(f"DECLARE VARIABLE {name} ARRAY<DOUBLE>")
    model.sparkSession.sql(f"SET VARIABLE {name} = (SELECT w FROM {{model}})", model=model)
    return name


def fit_text_model(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> TextModel:
    """Counts hashed n-grams of all documents and of trusted ones in one pass.

    The raw model covers every document; the trusted one the labelled sample,
    whose ids are broadcast (at most `limit`).  Without trusted documents every
    weight is 0.
    """
    sample = stored(labelled_sample(labels, limit), "labelled")
    counted = (docs.select("doc_id", word_hashes(word_array(F.col("text"))).alias("_hashes"))
               .join(F.broadcast(sample), "doc_id", "left")
               .select(F.coalesce("trusted", F.lit(False)).cast("int").alias("t"), F.explode(_grams(F.col("_hashes"))).alias("g"))
               .groupBy("g").agg(F.count(F.lit(1)).alias("raw"), F.sum("t").alias("trusted")))
    counts = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("g")).join(counted, "g", "left").fillna(0)
    rows = F.array_sort(F.collect_list(F.struct("g", "raw", "trusted")))
    table = counts.agg(rows.alias("rows"), F.sum("raw").alias("n_raw"), F.sum("trusted").alias("n_trusted"))
    share = F.coalesce(F.try_divide("n_trusted", "n_raw"), F.lit(0.0))
    weights = F.transform("rows", lambda r: F.log((r.trusted + PRIOR) / (r.raw * share + PRIOR)))
    return TextModel(_variable(table.select(weights.alias("w"))), sample)


def fit_threshold(docs: DataFrame, model: TextModel) -> float:
    """The score below which a document is rejected.

    It lies midway between the lowest trusted and the highest rejected documents
    of the labelled sample (a few outliers aside), but never above the lowest
    0.2 % of trusted ones.  Without examples of both kinds nothing is rejected.
    """
    scored = (docs.select("doc_id", "text").join(F.broadcast(model.sample), "doc_id")
              .select("trusted", word_hashes(word_array(F.col("text"))).alias("_hashes")).filter(F.size("_hashes") >= 50)
              .select("trusted", model.score("_hashes").alias("score")))
    low, high = scored.agg(F.percentile(F.when(F.col("trusted"), F.col("score")), 0.002),
                           F.percentile(F.when(~F.col("trusted"), F.col("score")), 0.99)).first()
    return float("-inf") if low is None or high is None else min(low, (low + high) / 2)


def _stem(word: Column) -> Column:
    return _bucket(F.xxhash64(F.lower(F.substring(word, 1, STEM))))


@dataclass(frozen=True)
class ToxicModel:
    """Log ratio of toxic to clean text per word beginning, and the score above which a text is toxic.

    `weights` names a session variable, as in TextModel.
    """

    weights: str
    threshold: float = float("inf")

    def score(self, words: str) -> Column:
        """The largest sum of weights, less FADE per word, over any stretch of the word array column `words`.

        A few toxic words count in full, however long the text around them is.
        """
        w, text = F.expr(self.weights), F.col(words)
        weight = lambda x: F.get(w, _stem(x))
        hits = F.filter(F.transform(text, lambda x, i: F.when(weight(x) > 0, i)), lambda i: i.isNotNull())
        zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("top"), F.lit(-1).alias("at"))

        def add(acc: Column, i: Column) -> Column:
            total = F.greatest(acc["sum"] - FADE * (i - acc["at"] - 1), F.lit(0.0)) + weight(F.get(text, i)) - FADE
            return F.struct(total.alias("sum"), F.greatest(acc["top"], total).alias("top"), i.alias("at"))

        return F.aggregate(hits, zero, add, lambda acc: acc["top"])


def fit_toxic_model(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> ToxicModel:
    """Learns toxic word beginnings from at most `limit` documents labelled toxic (1) or clean (0).

    The threshold spares 99.5 % of these clean ones.  Without examples of both kinds
    no text is toxic.
    """
    sample = (labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    known = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                   .select("toxic", word_array(F.col("text")).alias("_words")), "toxic-labelled")
    counted = (known.select(F.col("toxic").cast("int").alias("t"), F.explode("_words").alias("w")).groupBy(_stem(F.col("w")).alias("g"))
               .agg(F.sum("t").alias("toxic"), F.sum(1 - F.col("t")).alias("clean")))
    counts = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("g")).join(counted, "g", "left").fillna(0)
    table = counts.agg(F.array_sort(F.collect_list(F.struct("g", "toxic", "clean"))).alias("rows"),
                       F.coalesce(F.try_divide(F.sum("toxic"), F.sum("clean")), F.lit(0.0)).alias("share"))
    ratio = lambda r: F.log((r.toxic + PRIOR) / (r.clean * F.col("share") + PRIOR))
    model = ToxicModel(_variable(table.select(F.transform("rows", lambda r: F.when(ratio(r) > TOXIC, ratio(r)).otherwise(0.0)).alias("w"))))
    seen, clean = known.select("toxic", model.score("_words").alias("score")).agg(
        F.max("toxic"), F.percentile(F.when(~F.col("toxic"), F.col("score")), 0.995)).first()
    return ToxicModel(model.weights, clean) if seen and clean is not None else model


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts per document: words, word characters, symbols, repeated lines and words in repeated windows.

    A line counts as repeated if it has a word and equals an earlier line.  A word
    counts if any three-word window over it occurs twice or more in the text.
    Columns `keep`, then _words, _hashes and the counts; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    d = docs.select(*keep, text.alias("_text"), word_array(text).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    d = d.select(*keep, "_words", F.size("_words").cast("long").alias("n_words"),
                 F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                 F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("_lines"),
                 word_hashes(F.col("_words")).alias("_hashes"))
    base = (*keep, "_words", "_hashes", "n_words", "word_chars", "n_symbols")
    window = lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    d = d.select(*base, (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                 F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))), window).alias("_windows"))
    base = (*base, "n_dup_lines")
    # Plain numbers sort fast: the first bits of each window's hash, then its place.  Only windows
    # whose first bits recur are compared by their whole hash.
    d = d.select(*base, "_windows", F.sort_array(F.transform(
        "_windows", lambda h, i: h.bitwiseAND(~PLACES).bitwiseOR(i.cast("long")))).alias("_sorted"))
    near = lambda s, i: F.shiftright(s, PLACE_BITS) == F.shiftright(F.get("_sorted", i), PLACE_BITS)
    likely = F.filter("_sorted", lambda s, i: near(s, i - 1) | near(s, i + 1))
    place = lambda s: s.bitwiseAND(PLACES).cast("int")
    d = d.select(*base, F.sort_array(F.transform(
        likely, lambda s: F.struct(F.get("_windows", place(s)).alias("h"), place(s).alias("i")))).alias("_s"))
    twin = lambda s, i: (s.h == F.get("_s", i - 1).h) | (s.h == F.get("_s", i + 1).h)
    found = F.filter(F.transform("_s", lambda s, i: F.when(twin(s, i), s.i)), lambda i: i.isNotNull())
    d = d.select(*base, F.sort_array(found).alias("_at"))
    covered = F.aggregate(F.transform("_at", lambda p, i: F.least(F.lit(3), F.get("_at", i + 1) - p)), F.lit(0),
                          lambda a, b: a + b)
    return d.select(*base, covered.cast("long").alias("n_repeat_words"))


def _judged(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_words: int = 50,
            max_repeated: int = 50, limit: int = LABELLED) -> DataFrame:
    model = fit_text_model(docs, labels, limit)
    threshold = fit_threshold(docs, model)
    toxic = fit_toxic_model(docs, labels, limit)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (text_statistics(docs, keep).withColumn("score", model.score("_hashes"))
            .withColumn("_toxic", toxic.score("_words") > toxic.threshold).drop("_words", "_hashes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold) & ~F.col("_toxic")).drop("_toxic"))


def judge(docs: DataFrame, labels: DataFrame, **options: int) -> DataFrame:
    """Keeps or rejects every document by base rules and by its log-likelihood ratio.

    Base rules fail texts of fewer than `min_words` (50) words and those with more than
    `max_repeated` (50) percent of their words in repeated three-word windows.  The
    others stay if their n-grams fit trusted text (labels doc_id, quality, toxic)
    at least as well as the learned threshold asks, and no stretch of them is as
    toxic as texts labelled so.  Returns doc_id, the
    counts, score, base_failed and kept.  Null and empty texts fail the base rules.
    """
    return stored(_judged(docs, labels, **options), "judged")


def keep_good(docs: DataFrame, labels: DataFrame, **options: int) -> DataFrame:
    """The documents that `judge` keeps, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    # The row number keeps the optimizer from moving the filter below the projections, where it
    # would compute every statistic anew at each use.
    judged = _judged(whole, labels, ("_row",), **options).withColumn("_at", F.monotonically_increasing_id())
    return judged.filter(F.col("kept") & (F.col("_at") >= 0)).select("_row.*")
