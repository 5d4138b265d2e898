"""Importance resampling of documents towards trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.llm.common import running_total, stored, word_array
from kintrace.llm.quality import LABELLED, fit_text_model, word_hashes


def resample(docs: DataFrame, labels: DataFrame, share: float = 0.85, length: float = 200.0, seed: int = 11,
             limit: int = LABELLED) -> DataFrame:
    """Samples `share` of the documents without replacement, by importance weight.

    A document's log weight is the log ratio of two hashed n-gram models, trusted
    over raw text, as for a text of `length` n-grams, so that long and short
    documents compete evenly.  Adding Gumbel noise to the log weights and taking
    the highest keys draws without replacement in proportion to the weights.  The
    noise derives from doc_id and `seed`: reruns draw the same documents.

    Returns doc_id, log_weight and draw_key of the documents drawn, with kept true.  Null
    and empty texts have log weight 0 less `length`, so they come last; an empty
    table gives an empty result.  The cut is found by a range-sorted running
    count, not by collecting the sample.
    """
    model = fit_text_model(docs, labels, limit)
    scored = (docs.select("doc_id", word_hashes(word_array(F.col("text"))).alias("_hashes"))
              .select("doc_id", F.when(F.size("_hashes") > 0, length * model.score("_hashes")).otherwise(-length)
                      .alias("log_weight")))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = stored(scored.withColumn("draw_key", F.col("log_weight") - F.log(-F.log(uniform))), "draw")
    size = keyed.agg(F.ceil(share * F.count(F.lit(1))))
    ranked = running_total(keyed.select("*", (-F.col("draw_key")).alias("_last"), F.lit(1).alias("_one")),
                           ("_last", "doc_id"), "_one", "_rank")
    return (ranked.filter(F.col("_rank") <= size.scalar())
            .select("doc_id", "log_weight", "draw_key", F.lit(True).alias("kept")))
