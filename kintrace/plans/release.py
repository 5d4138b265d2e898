"""The line list for research: no names or ids, and no description that fits only a few contacts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kintrace.session import reliable

ANSWERS = ("testOferred", "testAccepted", "hivTestResult", "hivTestResultAfter")
DESCRIPTION = ("distrito", "us", "periodo_alocacao", "gender", "age_from")


def release_in_rounds(df: DataFrame, description: Sequence[str], hide: Sequence[str], at_least: int) -> DataFrame:
    """Releases rows whose description is shared by `at_least` rows, hiding one more value in each round.

    The first round compares the description as it is; each later one sets the next
    column of `hide` to NULL too and looks only at rows not released before.  Rows
    that stay rare are dropped.

    Rows are counted per description first, and the rounds work on these counts, so
    a description shared by very many rows is never gathered in one task.
    """
    groups, left = df.groupBy(*description).agg(F.count(F.lit(1)).alias("_n")), F.col("_round").isNull()
    groups = groups.withColumn("_round", F.lit(None).cast("int"))
    for i in range(len(hide) + 1):
        shown = [c for c in description if c not in hide[:i]]
        size = F.sum(F.when(left, F.col("_n"))).over(Window.partitionBy(*shown))
        groups = groups.withColumn("_size", size).withColumn("_round", F.when(left & (F.col("_size") >= at_least), i).otherwise(F.col("_round")))
    found = groups.filter(~left).select("_round", *[F.col(c).alias(f"_{c}") for c in description])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in description])
    value = {c: F.when(F.col("_round") <= hide.index(c), F.col(c)) if c in hide else F.col(c) for c in description}
    others = [c for c in df.columns if c not in description]
    return df.join(found, same).select(*[v.alias(c) for c, v in value.items()], *others)


def index_case_deidentified(report: DataFrame, at_least: int = 5) -> DataFrame:
    """Site, reporting month, gender and age band of each contact with the test answers, as far as they can be released."""
    gender = F.upper(F.trim("personContactGender"))
    rows = reliable(report.select(
        "distrito", "us", "periodo_alocacao", F.when(gender != "", gender).alias("gender"),
        (F.floor(F.col("personContactAge") / 10) * 10).cast("bigint").alias("age_from"), *ANSWERS))
    return release_in_rounds(rows, DESCRIPTION, ("us", "periodo_alocacao", "gender"), at_least)
