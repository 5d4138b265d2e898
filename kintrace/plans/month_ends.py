"""The line list as it was, or would have been, on a series of report dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import live
from kintrace.plans.index_cases import index_forms
from kintrace.plans.line_list import about, report_rows, report_stages
from kintrace.plans.person_facts import person_facts
from kintrace.session import reliable
from kintrace.sources.extracts import Extracts


# People, counted once per date, whose copies are sought by a filter on the scans; what is found of them is broadcast in turn.
FEW_COPIES = 250_000


def month_ends(year: int) -> list[dt.date]:
    return [dt.date(year + m // 12, m % 12 + 1, 1) - dt.timedelta(1) for m in range(1, 13)]


def _on(date: Column, site: str = "site") -> Column:
    return F.concat_ws("@", site, date.cast("string"))



def _date() -> Column:
    return F.to_date(F.right("site", F.lit(10)))


def on_each_date(t: Extracts, dates: Sequence[dt.date], codes: Codes = CODES) -> Extracts:
    """The extracts with a copy of every site for each report date, named `site@date`.

    All keys of the report begin with the site, so one plan over these copies gives
    the reports of all dates, each apart from the others.  Only what the report
    looks up per date is copied: index forms, and of the observations their answers,
    allocations with what is part of them, and not-found reasons.

    The planner takes the copies for as small as one copy, compressed, and would
    broadcast millions of rows through the driver; the hint has them shuffled.
    """
    wanted = (F.col("concept_id").isin(codes.test_place, codes.index_test_date, codes.origin, codes.allocation)
              | F.col("value_coded").isin(*codes.not_found_labels))
    allocations = t.obs.filter((F.col("concept_id") == codes.allocation) & live()).select("site", F.col("obs_id").alias("obs_group_id")).distinct()
    parts = t.obs.filter(F.col("obs_group_id").isNotNull()).join(allocations, ["site", "obs_group_id"], "left_semi").select(*t.obs.columns)
    frames = {"obs": reliable(t.obs.filter(wanted & live()).unionByName(parts)), "encounter": index_forms(t, codes)}
    tables = ("obs", "encounter", "person", "patient", "person_name", "patient_identifier", "person_address", "person_attribute",
              "relationship", "cohort_member", "users", "site_meta")
    date = F.explode(F.array(*[F.lit(d) for d in dates])).alias("_date")
    copies = {n: frames.get(n, t.table(n)).select("*", date).withColumn("site", _on(F.col("_date"))).drop("_date") for n in tables}
    return t.using(**{n: df if n in ("users", "site_meta") else df.hint("merge") for n, df in copies.items()})


def index_cases_on_dates(t: Extracts, dates: Sequence[dt.date], params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """The report's rows for every date in `dates`, as if it had been the last day of follow-up, enrolment and age.

    People's latest answers come from one scan of `obs`: partial maxima between
    two report dates, merged by a running maximum.
    """
    copies = on_each_date(t, dates, codes)
    each = ReportParams(params.start, _date(), _date(), _date())

    def facts(people: DataFrame, names: Sequence[str]) -> DataFrame:
        known = people.select(F.expr("left(site, length(site) - 11)").alias("site"), "person_id").distinct()
        found = person_facts(about(t, reliable(known)), names, ReportParams.until(max(dates), params.start), codes, dates)
        return found.withColumn("site", _on(F.col("report_date"))).drop("report_date")

    rows = report_rows(copies, report_stages(copies, each, codes, facts_of=facts, few=FEW_COPIES).line_list)
    return rows.select(_date().alias("report_date"), F.expr("left(us, length(us) - 11)").alias("us"), *[c for c in rows.columns if c not in ("site", "us")])
