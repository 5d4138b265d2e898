"""URL filter: allow and block rules, and boosted trees on lexical features for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kintrace.llm.common import stored

FEATURES = ("url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "mark_ratio", "entropy", "n_params",
            "suffix_share", "suffix_block_rate")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """After the first :// up to /, ?, # or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path(url: Column) -> Column:
    """After the host up to ?, # or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Index of the longest rule that fits columns `host` and `path`; null if none does.

    A rule such as ("block", "example.com/en/") fits its host and all subdomains
    where the path starts with the rule's.
    """
    found = F.lit(None).cast("int")
    for i, (_, rule) in sorted(enumerate(rules), key=lambda r: (len(r[1][1]), -r[0])):
        name, slash, start = rule.partition("/")
        fits = (F.col("host") == name) | F.col("host").endswith("." + name)
        found = F.when(fits & F.col("path").startswith(slash + start), i).otherwise(found)
    return found


def _with_features(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    share = lambda ch: (F.char_length(url) - F.char_length(F.replace(url, ch))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda acc, ch: F.when(ch == "", acc).otherwise(
        acc - share(ch) * F.log2(share(ch))))
    return pages.withColumns({
        "url_length": F.char_length(url).cast("double"), "host_length": F.char_length("host").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "path_depth": F.regexp_count("path", F.lit("/[^/]+")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size, "mark_ratio": F.regexp_count(url, F.lit("[-_~%]")) / size,
        "entropy": entropy, "n_params": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], limit: int = 20_000, trees: int = 10,
               seed: int = 3) -> DataFrame:
    """Allows or blocks every URL: by the longest rule that fits, else by a trained model.

    Rules label URLs, and gradient-boosted trees learn those labels from the form
    of the URL: length, depth, digit and mark ratios, character entropy, number of
    parameters and statistics of the host's suffix.  Suffix statistics count all
    URLs; the trees see at most `limit` labelled URLs, chosen by a hash of the URL.
    If the labels hold one verdict only, the model gives that one; without labels,
    allow.  A null URL or one without :// has an empty host and path.

    Returns page_id, url, host, path, rule, verdict and block_score (the model's
    probability; null without a model).
    """
    kinds, names = (F.array(*[F.lit(r[k]) for r in rules]) if rules else F.array().cast("array<string>") for k in (0, 1))
    d = (pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
         .withColumn("_rule", matched_rule(rules))
         .withColumn("_kind", F.get(kinds, F.col("_rule"))))
    d = _with_features(d)
    block = F.when(F.col("_kind").isNotNull(), (F.col("_kind") == "block").cast("double"))
    suffixes = stored(d.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("_n"), F.count(block).alias("_known"), F.coalesce(F.sum(block), F.lit(0.0)).alias("_blocked")), "suffixes")
    total = suffixes.agg(F.sum("_n")).scalar()
    d = d.join(suffixes.select("suffix", (F.col("_n") / total).alias("suffix_share"),
                               ((F.col("_blocked") + 0.5) / (F.col("_known") + 1)).alias("suffix_block_rate")), "suffix")
    known = (d.filter("_kind is not null").select(*FEATURES, block.alias("label"), F.xxhash64("url").alias("_h"), "page_id")
             .orderBy("_h", "page_id").limit(limit))
    known = stored(known, "labelled-urls")
    # Both verdicts weigh the same in training, however many URLs the rules happen to block.
    of_class = Window.partitionBy("label")
    known = known.withColumn("_weight", 1 / F.count(F.lit(1)).over(of_class) * limit)
    classes = [r.label for r in known.select("label").distinct().orderBy("label").collect()]
    if len(classes) == 2:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
        fitted = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="_weight",
                               predictionCol="_prediction", maxIter=trees, maxDepth=4, seed=seed)
        fitted = fitted.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(assembler.transform(known))
        d = fitted.transform(assembler.transform(d)).withColumn("block_score", F.get(vector_to_array("_probability"), F.lit(1)))
    else:
        d = d.withColumn("block_score", F.lit(classes[0] if classes else None).cast("double"))
    verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return d.select("page_id", "url", "host", "path", F.get(names, F.col("_rule")).alias("rule"),
                    F.coalesce("_kind", verdict).alias("verdict"), "block_score")
