"""Index patients: their latest index-testing form, its test facts, and cohort enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import decode, live
from kintrace.operators.temporal import rows_at_latest
from kintrace.sources.extracts import Extracts
from kintrace.sources.site_meta import default_location, index_form_types, small

FORM_COLUMNS = ("site", "encounter_id", "patient_id", "encounter_datetime")


def index_forms(t: Extracts, codes: Codes = CODES) -> DataFrame:
    """Live encounters of each site's index-testing form type."""
    return (t.encounter.filter(live())
            .join(small(index_form_types(t.site_meta, codes)), ["site", "encounter_type"], "left_semi"))


def latest_index_encounter(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """Each live patient's index forms at the default location at its latest time (ties kept)."""
    live_patients = t.patient.filter(live()).select("site", "patient_id")
    forms = (index_forms(t, codes)
             .filter(F.to_date("encounter_datetime") <= F.lit(params.cutoff))
             .join(small(default_location(t.site_meta, codes)), ["site", "location_id"], "left_semi")
             .select(*FORM_COLUMNS))
    latest = rows_at_latest(forms, ["site", "patient_id"], "encounter_datetime")
    return (latest.join(live_patients, ["site", "patient_id"], "left_semi")
            .dropDuplicates(["site", "encounter_id"])
            .select("site", "patient_id", "encounter_id", "encounter_datetime"))


def _form_facts(t: Extracts, codes: Codes) -> DataFrame:
    """Per (site, encounter_id): the index-form answers, one grouped pass over the form's obs.

    Each coded answer is the value of the obs with the highest obs_id; `max_by`
    over two fixed-width columns keeps the aggregate hash-based.
    """
    concepts = (codes.test_place, codes.index_test_date, codes.origin)
    obs = t.obs.filter(live() & F.col("concept_id").isin(*concepts)
                       & F.col("encounter_id").isNotNull())
    concept = F.col("concept_id")
    is_place = concept == codes.test_place
    qualifies = is_place & F.col("value_coded").isin(*codes.index_places)

    def latest_answer(cond):
        return F.max_by(F.when(cond, F.col("value_coded")), F.when(cond, F.col("obs_id")))

    return obs.groupBy("site", "encounter_id").agg(
        latest_answer(is_place).alias("place_code"),
        latest_answer(qualifies).alias("qualifying_place"),
        F.max(F.when(qualifies, F.col("obs_id"))).alias("qualifying_obs"),
        F.max(F.when(concept == codes.index_test_date, F.col("value_datetime"))).alias("test_date"),
        latest_answer(concept == codes.origin).alias("origin_code"),
    )


def index_form_pivot(t: Extracts, codes: Codes = CODES) -> DataFrame:
    """One row per live index form with its test place, test date and originating service codes."""
    forms = index_forms(t, codes).select(*FORM_COLUMNS).dropDuplicates(["site", "encounter_id"])
    return (forms.join(_form_facts(t, codes), ["site", "encounter_id"], "left")
            .select(*FORM_COLUMNS, "place_code", "test_date", "origin_code"))


def index_cases(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """Index patients from their latest index form, if it records a valid test place.

    Only the forms at the latest time count; an older form is never used.  Of
    tied forms the one with the highest encounter_id gives place and origin.
    """
    latest = latest_index_encounter(t, params, codes)
    qualifying = (latest.join(_form_facts(t, codes), ["site", "encounter_id"], "inner")
                  .filter(F.col("qualifying_obs").isNotNull()))
    picked = qualifying.groupBy("site", "patient_id").agg(
        F.max("encounter_datetime").alias("data_aceita"),
        F.max("test_date").alias("data_testagem"),
        F.max(F.struct("encounter_id", F.col("qualifying_place").alias("place"),
                       F.col("origin_code").alias("origin"))).alias("_pick"),
    )
    return picked.select(
        "site", "patient_id", "data_aceita", "data_testagem",
        decode(F.col("_pick.place"), codes.place_labels).alias("local_teste"),
        decode(F.col("_pick.origin"), codes.origin_labels).alias("indexOrigemCi"))


def enrolled_index_patients(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """Patients enrolled in the tracked cohort between start and cutoff (voided enrolments count)."""
    day = F.to_date("date_created")
    return (t.cohort_member
            .filter((F.col("cohort_id") == codes.tracked_cohort)
                    & (day >= F.lit(params.start)) & (day <= F.lit(params.cutoff)))
            .groupBy("site", "patient_id").agg(F.min("date_created").alias("first_enrolled")))
