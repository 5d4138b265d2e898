"""Per-person observation facts under the latest-day rule.

Every fact is a `LatestSpec`; `person_facts` computes any set of them in one
scan of `obs` and one grouped aggregate on (site, person_id), so the report reads
the largest table once however many facts it needs.  The scan filter is the OR
of the facts' questions, which Parquet receives as a pushed-down `IN` filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import decode, in_days, live, yes_no
from kintrace.operators.temporal import LatestSpec, latest_facts, latest_facts_by_date
from kintrace.sources.extracts import Extracts

KEY = ("site", "person_id")


# Report column names of each fact.
FACT_COLUMNS = {
    "baseline": ("hivTestResultId", "hivTestResult", "hivTestDate"),
    "followup": ("hivTestResultIdAfter", "hivTestResultAfter", "hivTestDateAfter"),
    "offered": ("testOferred", "obsTesteOferedDate"),
    "accepted": ("testAccepted", "obsTesteAcceptedDate"),
    "identifier": ("nidContact",),
    "art_start": ("artStartDate",),
    "not_found": ("not_found_code", "not_found_time"),
    "referral": ("referredHFName",),
}


def fact_specs(params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> dict[str, LatestSpec]:
    concept = F.col("concept_id")
    hiv = concept.isin(*codes.hiv_result)
    valid = F.col("value_coded").isin(*codes.valid_results)
    window = in_days("obs_datetime", params.start, params.monitoring)
    upto = in_days("obs_datetime", end=params.monitoring)
    return {
        "baseline": LatestSpec("baseline", hiv & in_days("obs_datetime", end=params.start, end_inclusive=False),
                               ("value_coded",), valid),
        "followup": LatestSpec("followup", hiv & upto, ("value_coded",), valid),
        "offered": LatestSpec("offered", (concept == codes.test_offered) & window, ("value_coded",)),
        "accepted": LatestSpec("accepted", (concept == codes.test_accepted) & window, ("value_coded",)),
        "identifier": LatestSpec("identifier", (concept == codes.contact_identifier) & window, ("value_text",)),
        "art_start": LatestSpec("art_start", (concept == codes.art_start) & upto, ("value_datetime",)),
        "not_found": LatestSpec("not_found", (concept == codes.not_found) & window, ("value_coded",)),
        "referral": LatestSpec("referral", (concept == codes.referral) & window, ("value_text",)),
    }


def _questions(names: Sequence[str], codes: Codes) -> list[int]:
    by_fact = {
        "baseline": codes.hiv_result, "followup": codes.hiv_result,
        "offered": (codes.test_offered,), "accepted": (codes.test_accepted,),
        "identifier": (codes.contact_identifier,), "art_start": (codes.art_start,),
        "not_found": (codes.not_found,), "referral": (codes.referral,),
    }
    return sorted({c for n in names for c in by_fact[n]})


def fact_columns(name: str, spec: LatestSpec, codes: Codes = CODES) -> list[Column]:
    """The report columns of one fact, in the order of `FACT_COLUMNS[name]` (unnamed)."""
    if name in ("baseline", "followup"):
        v = spec.value("value_coded")
        labels = codes.result_labels if name == "baseline" else codes.followup_labels
        return [v, decode(v, labels), spec.day()]
    if name in ("offered", "accepted"):
        return [F.when(spec.present(), yes_no(spec.value("value_coded"), codes.yes)), spec.last_time()]
    if name in ("identifier", "referral"):
        return [spec.value("value_text")]
    if name == "art_start":
        return [F.to_date(spec.value("value_datetime"))]
    if name == "not_found":
        return [spec.value("value_coded"), spec.last_time()]
    raise KeyError(name)


def person_facts(t: Extracts, names: Sequence[str], params: ReportParams = DEFAULT_PARAMS,
                 codes: Codes = CODES, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """One row per (site, person_id) having any of the named facts, with their report columns.

    A follow-up result on or before the baseline day is dropped, as the report does.
    Besides the report columns, `has_<fact>` tells whether the person has the fact.
    With `dates` there is such a row for each of them, as `report_date`.
    """
    specs = fact_specs(params, codes)
    chosen = [specs[n] for n in names]
    # Each fact's own questions and dates, so that the scan skips other years too.
    wanted = reduce(lambda a, b: a | b, [s.where for s in chosen])
    obs = t.obs.filter(live() & F.col("concept_id").isin(*_questions(names, codes)) & wanted)
    wide = latest_facts(obs, KEY, chosen) if dates is None else latest_facts_by_date(obs, KEY, chosen, dates)
    flags = {n: F.coalesce(specs[n].present(), F.lit(False)) for n in names}
    if "followup" in names and "baseline" in names:
        fu, base = specs["followup"], specs["baseline"]
        flags["followup"] = flags["followup"] & (~flags["baseline"] | (fu.day() > base.day()))
    cols: list[Column] = []
    for n in names:
        cols += [F.when(flags[n], c) for c in fact_columns(n, specs[n], codes)]
    named = [c.alias(name) for c, name in zip(cols, [c for n in names for c in FACT_COLUMNS[n]])]
    out = wide.select(*KEY, *([] if dates is None else ["report_date"]), *[f.alias(f"has_{n}") for n, f in flags.items()], *named)
    return out.filter(reduce(lambda a, b: a | b, [F.col(f"has_{n}") for n in names]))


def single_fact(t: Extracts, name: str, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """The persons having one fact, with its columns only."""
    needs = ["baseline", "followup"] if name == "followup" else [name]
    df = person_facts(t, needs, params, codes).filter(F.col(f"has_{name}"))
    keep = [c for c in df.columns if not c.startswith("has_")]
    if name == "followup":
        keep = [c for c in keep if c not in ("hivTestResultId", "hivTestResult", "hivTestDate")]
    return df.select(*keep)


def latest_observation(t: Extracts, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """For every person and question: the value on the last day it was answered.

    The last answer is a partial maximum, which copies of a row don't change, so
    the values are never shuffled row by row.  Only the ids are made distinct, to
    count the answers of a day.
    """
    values = ("value_coded", "value_numeric", "value_text", "value_datetime")
    key = ("site", "person_id", "concept_id")
    rows = t.obs.filter(live() & in_days("obs_datetime", end=params.monitoring))
    last = (rows.groupBy(*key).agg(F.max(F.struct("obs_datetime", "obs_id", *values)).alias("w"))
            .withColumn("last_day", F.to_date("w.obs_datetime")))
    per_day = (rows.select(*[F.col(c).alias(f"_{c}") for c in key], F.to_date("obs_datetime").alias("_last_day"), "obs_id").distinct()
               .groupBy(*[f"_{c}" for c in (*key, "last_day")]).agg(F.count(F.lit(1)).alias("n_on_day")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, "last_day")])
    return last.join(per_day, same).select(
        *key, "last_day", F.col("w.obs_datetime").alias("last_time"), *[F.col(f"w.{v}").alias(v) for v in values], "n_on_day")


def contact_test_history(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """Every valid HIV result per person and day, up to the monitoring date."""
    obs = (t.obs.filter(live() & F.col("concept_id").isin(*codes.hiv_result)
                        & F.col("value_coded").isin(*codes.valid_results)
                        & in_days("obs_datetime", end=params.monitoring))
           .select("site", "person_id", "obs_id", "obs_datetime", "value_coded")
           .dropDuplicates(["site", "obs_id"]))
    per_day = (obs.groupBy("site", "person_id", F.to_date("obs_datetime").alias("test_day"))
               .agg(F.max(F.struct("obs_datetime", "obs_id", "value_coded")).alias("w"),
                    F.count(F.lit(1)).alias("n_results")))
    return per_day.select("site", "person_id", "test_day", F.col("w.value_coded").alias("result"),
                          "n_results", (F.col("test_day") < F.lit(params.start)).alias("is_baseline"))
