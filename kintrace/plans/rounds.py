"""What each round of index testing brought, from one index form of a patient to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import live
from kintrace.operators.temporal import events_between
from kintrace.plans.index_cases import index_forms
from kintrace.sources.extracts import Extracts
from kintrace.sources.site_meta import default_location, small

ROUND = ("site", "patient_id", "start_day", "end_day")


def testing_rounds(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """A round starts on each day a live patient has an index form at the default location; it ends before the next, or at the cutoff."""
    day = F.to_date("encounter_datetime")
    starts = (index_forms(t, codes).filter(day <= F.lit(params.cutoff))
              .join(small(default_location(t.site_meta, codes)), ["site", "location_id"], "left_semi")
              .select("site", "patient_id", day.alias("start_day")).distinct()
              .join(t.patient.filter(live()).select("site", "patient_id"), ["site", "patient_id"], "left_semi"))
    following = F.lead("start_day").over(Window.partitionBy("site", "patient_id").orderBy("start_day"))
    return starts.withColumn("end_day", F.coalesce(F.date_sub(following, 1), F.lit(params.cutoff)))


def index_testing_rounds(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """Per round, how many people are linked to the patient, and how many of them were tested, positive or not found in it.

    The line list looks at the latest form only; here every earlier one counts too.
    Voided and self links count.  A person's answers are first reduced to one row a day.
    """
    answer, tests = F.col("value_coded"), F.col("concept_id").isin(*codes.hiv_result)
    found = {"n_tested": tests & answer.isin(*codes.valid_results), "n_positive": tests & (answer == codes.positive),
             "n_not_found": answer.isin(*codes.not_found_labels)}
    days = (t.obs.filter(live() & reduce(lambda a, b: a | b, found.values()))
            .groupBy("site", "person_id", F.to_date("obs_datetime").alias("day"))
            .agg(*[F.max(F.coalesce(c, F.lit(False))).alias(n) for n, c in found.items()]))

    rounds = testing_rounds(t, params, codes)
    ends = F.explode(F.array(F.struct(F.col("person_a").alias("patient_id"), F.col("person_b").alias("person_id")),
                             F.struct(F.col("person_b").alias("patient_id"), F.col("person_a").alias("person_id"))))
    links = (t.relationship.filter(F.col("relationship").isin(*codes.contact_types)).select("site", ends.alias("_e"))
             .select("site", "_e.patient_id", "_e.person_id").distinct())
    contacts = links.groupBy("site", "patient_id").agg(F.count(F.lit(1)).alias("n_contacts"))
    seen = (events_between(rounds.join(links, ["site", "patient_id"]), days, ["site", "person_id"], "start_day", "end_day", "day")
            .groupBy(*ROUND, "person_id").agg(*[F.max(n).alias(n) for n in found])
            .groupBy(*ROUND).agg(*[F.count_if(n).alias(n) for n in found]))
    return (rounds.join(contacts, ["site", "patient_id"], "left").join(seen, list(ROUND), "left")
            .fillna(0, ["n_contacts", *found]).select(*ROUND, "n_contacts", *found))
