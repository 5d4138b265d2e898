"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kintrace.llm.common import running_total, stored, word_array


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   max_epochs: int = 2) -> DataFrame:
    """Words that each source should give to the mix.

    `sizes` has a row (source, source_size) per source.  Sources take `weights`
    in code-point order, null last, repeating.  They share `share` times the
    total size by weight; no target exceeds `max_epochs` times its source's size,
    and what a capped source leaves is shared again by weight among the others.

    The level at which sharing stops follows from sorting sources by cap per
    weight: capped sources come first, and the rest divide what remains.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    s = (sizes.withColumn("_w", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
         .withColumn("_cap", max_epochs * F.col("source_size").cast("double")))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, whole = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    s = (s.withColumn("_left", share * F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
         .withColumn("_ws", F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
         .withColumn("_at", F.row_number().over(by_cap))
         .withColumn("_level", F.col("_left") / F.col("_ws")))
    open_at = F.when(F.col("_cap") / F.col("_w") >= F.col("_level"), F.col("_at"))
    level = F.min_by("_level", open_at).over(whole)
    return s.withColumn("_final", level).select(
        "source", "source_size", F.least("_cap", F.col("_final") * F.col("_w")).alias("target"))


def fair_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2,
             seed: int = 7) -> DataFrame:
    """Chooses how often each document enters a mix whose sources have target shares.

    Every source's documents are shuffled (by a hash of doc_id and `seed`) and
    queued, up to `max_epochs` times over.  An entry's virtual finish time is the
    number of its source's words queued so far, itself included, over the source's
    target.  All entries are range-sorted by that time, and the mix ends where its
    words reach the sum of all targets.  Reruns choose the same entries.

    Returns doc_id, source, size (words), source_size, target, copies (times
    taken) and taken (words).  A null text has size 0, and documents without words
    are taken 0 words; a null source is a source of its own; an empty table gives
    an empty result.  Rows that share a doc_id are one document, under the first of
    their sources; rows without one stay out of the mix and its targets.  Running
    totals are split by range, so a source that holds most documents is summed by
    many tasks.
    """
    sizes = docs.filter("doc_id is not null").select("doc_id", "source", F.size(word_array(F.col("text"))).cast("long").alias("size"))
    d = stored(sizes.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "sizes")
    targets = source_targets(d.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    targets = stored(targets.withColumn("_start", F.coalesce(F.sum("source_size").over(
        Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))), "targets")
    order = ("source", "_shuffle", "doc_id")  # nulls sort first, as in _start
    queued = running_total(d.withColumn("_shuffle", F.xxhash64("doc_id", F.lit(seed))), order, "size", "_sofar")
    t = targets.withColumnRenamed("source", "_source")
    queued = queued.join(t, F.col("source").eqNullSafe(F.col("_source")))
    entries = (queued.withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
               .withColumn("_finish", (F.col("_sofar") - F.col("_start") + F.col("_epoch") * F.col("source_size"))
                           / F.col("target"))
               .filter(F.col("size") > 0).select("_finish", "doc_id", "_epoch", "size"))
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)))
    taken = (running_total(entries, ("_finish", "doc_id", "_epoch"), "size", "_total")
             .filter(F.col("_total") <= budget.scalar())
             .groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies")))
    return (d.join(t, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "doc_id", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("copies", F.lit(0)).alias("copies"),
                    (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken")))


def mixed(docs: DataFrame, **options: float) -> DataFrame:
    """The documents that the mix takes, with all their columns and `copies` (added last).

    A column of that name in `docs` is replaced.
    """
    taken = fair_mix(docs, **options).filter("copies > 0").select("doc_id", "copies")
    own = [F.col("d")[c].alias(c) for c in docs.columns if c != "copies"]
    return docs.select(F.struct(*docs.columns).alias("d")).join(taken.alias("t"), F.col("d.doc_id") == F.col("t.doc_id")).select(*own, F.col("t.copies"))
