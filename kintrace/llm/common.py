"""Word splitting, stored intermediate tables and distributed running totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kintrace.session import scratch_path

# Words are runs of anything but the ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), lambda w: w != "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` as Parquet under the shared checkpoint folder and rereads it.

    Cuts the lineage: a lost executor rereads files instead of recomputing.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(items: DataFrame, key: str, size: int) -> Iterator[list[tuple[int, str]]]:
    """(key, text) of all rows that have a text, in blocks of about `size` characters, for queries that go to every task."""
    block, held = [], 0
    for r in items.select(key, "text").filter("text is not null").toLocalIterator():
        block.append(tuple(r))
        held += len(r.text)
        if held > size:
            yield block
            block, held = [], 0
    if block:
        yield block


def running_total(df: DataFrame, order: Sequence[str], weight: str, total: str) -> DataFrame:
    """Adds `total`: the sum of `weight` over all rows up to and including this one in `order`.

    `order` should identify a row, so that reruns agree and no key is too large
    for a task.  Rows are range-partitioned; each partition is summed on its own,
    and only one sum per partition meets in a single task.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "ranged")
    upto = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_slice").agg(F.sum(weight).alias("_sum"))
               .select("_slice", F.coalesce(F.sum("_sum").over(upto), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_inside", F.sum(weight).over(inside)).join(F.broadcast(offsets), "_slice")
            .withColumn(total, F.col("_before") + F.col("_inside")).drop("_slice", "_before", "_inside"))


def numbered(df: DataFrame, order: Sequence[str], number: str) -> DataFrame:
    """Stores `df` sorted by `order` and adds `number`: 0, 1, 2, ... without gaps.

    `order` should identify a row.  Only one count per partition meets in a single task.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({"_slice": F.spark_partition_id(), "_place": place}), "numbered")
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_slice").count().select("_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(offsets), "_slice").withColumn(number, F.col("_before") + F.col("_place")).drop("_slice", "_place", "_before")
