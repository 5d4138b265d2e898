"""Id ranges by which a site's tables are read in parallel, each with a similar number of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kintrace.schemas import EXTRACTS

# Most ids of a range, and the span of ids that are counted together.
LARGEST, SPAN = 10_000, 1024


def id_ranges(df: DataFrame, table: str, largest: int = LARGEST, span: int = SPAN) -> DataFrame:
    """Splits the ids of `df` (its first column) into consecutive ranges per site, after where the ids really lie.

    Even steps between the lowest and the highest id would give most rows to one
    range wherever ids have gaps.  Here ids are counted per `span` of numbers, and a
    range takes spans until it could pass `largest` distinct ids.  Only one row per
    span is put in order.  Returns table_name, site, range_no (from 1), first_id,
    last_id (both occur) and n_rows, repeated rows included.
    """
    key = df.columns[0]
    ids = df.groupBy("site", F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    spans = ids.groupBy("site", (F.col("id") - F.pmod(F.col("id"), F.lit(span))).alias("span")).agg(
        F.count(F.lit(1)).alias("ids"), F.sum("n").alias("n"), F.min("id").alias("first"), F.max("id").alias("last"))
    before = F.coalesce(F.sum("ids").over(Window.partitionBy("site").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (spans.withColumn("range_no", (F.floor(before / (largest - span)) + 1).cast("int")).groupBy("site", "range_no")
            .agg(F.min("first").alias("first_id"), F.max("last").alias("last_id"), F.sum("n").alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "site", "range_no", "first_id", "last_id", "n_rows"))


def source_read_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """The id ranges of all tables that have an id."""
    return reduce(DataFrame.unionByName, [id_ranges(df, name) for name, df in tables.items() if name != "site_meta"])


def predicates(ranges: DataFrame, table: str, site: str) -> list[str]:
    """One SQL condition per range of a site's table, for reads that run side by side.

    The first range also takes lower and missing ids and the last one higher ids, so
    rows that came since the ranges were made are read too, and none is read twice.
    """
    key = EXTRACTS[table].fieldNames()[0]
    starts = [r.first_id for r in ranges.filter((F.col("table_name") == table) & (F.col("site") == site)).orderBy("range_no").select("first_id").collect()]
    if len(starts) < 2:
        return ["1 = 1"]
    middle = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(starts[1:], starts[2:])]
    return [f"{key} < {starts[1]} OR {key} IS NULL", *middle, f"{key} >= {starts[-1]}"]
