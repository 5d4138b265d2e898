"""Expected monthly test counts once late entries are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, Codes
from kintrace.functions import in_days, live
from kintrace.session import reliable
from kintrace.sources.extracts import Extracts


def growth_until_complete(counts: DataFrame) -> DataFrame:
    """Per month of a year: by what factor its count at the year's end still grows.

    `counts` has month (1 to 12), delay (months until entry) and n.  Growth from a
    delay of d - 1 to d months is taken from the months old enough to show it; a
    month's factor is the product over the delays that it has yet to see.
    """
    def entered(d: int, delay: int):
        return F.sum(F.when((F.col("month") <= 12 - d) & (F.col("delay") <= delay), F.col("n")).otherwise(0))

    ratios = counts.agg(*[F.when(entered(d, d - 1) > 0, entered(d, d) / entered(d, d - 1)).otherwise(1.0).alias(f"g{d}")
                          for d in range(1, 12)])
    factors, left = [F.struct(F.lit(1).alias("month"), F.lit(1.0).alias("factor"))], F.lit(1.0)
    for month in range(2, 13):
        left = left * F.coalesce(F.col(f"g{13 - month}"), F.lit(1.0))
        factors.append(F.struct(F.lit(month).alias("month"), left.alias("factor")))
    return ratios.select(F.inline(F.array(*factors)))


def test_count_nowcast(t: Extracts, year: int = 2024, codes: Codes = CODES) -> DataFrame:
    """HIV tests per site and month of `year`: entered by the year's end, expected in all, and entered by now.

    Observations are read once and reduced to a count per site, month and delay;
    everything after works on these few rows.
    """
    tests = (t.obs.filter(live() & F.col("concept_id").isin(*codes.hiv_result) & F.col("value_coded").isin(*codes.valid_results)
                          & in_days("obs_datetime", dt.date(year, 1, 1), dt.date(year, 12, 31)))
             .select("site", "obs_id", "obs_datetime", "date_created").dropDuplicates(["site", "obs_id"]))
    months = (F.year("date_created") - year) * 12 + F.month("date_created") - F.month("obs_datetime")
    counts = reliable(tests.groupBy("site", F.month("obs_datetime").alias("month"), F.greatest(months, F.lit(0)).alias("delay"))
                      .agg(F.count(F.lit(1)).alias("n")))
    known = F.coalesce(F.sum(F.when(F.col("month") + F.col("delay") <= 12, F.col("n"))), F.lit(0))
    per_month = counts.groupBy("site", "month").agg(known.alias("n_known"), F.sum("n").alias("n_final"))
    return (per_month.join(F.broadcast(growth_until_complete(counts)), "month")
            .select("site", F.format_string("%d%02d", F.lit(year), F.col("month")).alias("month"), "n_known",
                    (F.col("n_known") * F.col("factor")).alias("n_expected"), "n_final"))
