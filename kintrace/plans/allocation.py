"""Allocation of patients to field workers, and the not-found reasons that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import decode, full_name, in_days, live, reporting_period
from kintrace.operators.relations import leaf_rows, mark_parents, resolve_text_key, text_key
from kintrace.operators.temporal import descending, events_by_key, labels_since, nulls_last, pick_on_last_day
from kintrace.sources.extracts import Extracts
from kintrace.sources.site_meta import small

ALLOCATION_COLUMNS = ("site", "obs_id", "person_id", "obs_datetime", "value_text")


def _live_allocations(t: Extracts, codes: Codes, obs: DataFrame | None = None) -> DataFrame:
    return (t.obs if obs is None else obs).filter((F.col("concept_id") == codes.allocation) & live())


def _users(t: Extracts) -> DataFrame:
    """Field-worker accounts; a fixed handful per site, so broadcast."""
    return small(t.users.select("site", "user_id", "system_id", "username",
                                F.col("person_id").alias("user_person_id")))


def leaf_allocations(t: Extracts, codes: Codes = CODES) -> DataFrame:
    """Live allocation obs that no obs (voided or not) names as its group parent."""
    rows = _live_allocations(t, codes).select("site", "obs_id", "person_id", "obs_datetime")
    return leaf_rows(rows, t.obs, ["site"], "obs_id", "obs_group_id").dropDuplicates(["site", "obs_id"])


def allocation_user_match(t: Extracts, codes: Codes = CODES) -> DataFrame:
    """Users whose system_id equals the allocation text ignoring case and trailing spaces."""
    rows = (_live_allocations(t, codes).filter(F.col("value_text").isNotNull())
            .select("site", "obs_id", "value_text"))
    return (resolve_text_key(rows, "value_text", _users(t), "system_id")
            .select("site", "obs_id", "user_id", "username").dropDuplicates(["site", "obs_id", "user_id"]))


def unmatched_allocations(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """Allocations in the window whose text is NULL or names no user of the site."""
    rows = (_live_allocations(t, codes).filter(in_days("obs_datetime", params.start, params.monitoring))
            .select(*ALLOCATION_COLUMNS).withColumn("_tk", text_key("value_text")))
    keys = _users(t).select("site", text_key("system_id").alias("_tk"))
    return (rows.join(keys, ["site", "_tk"], "left_anti").drop("_tk")
            .dropDuplicates(["site", "obs_id"])
            .select("site", "obs_id", "person_id", "obs_datetime", "value_text"))


def index_allocation(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES,
                     obs: DataFrame | None = None) -> DataFrame:
    """Each person's latest allocation day in the window, with the worker's username and name.

    Standalone allocations (no encounter, no comment) are candidates.  The last
    day is that of a candidate without child obs; every candidate of that day
    may name the worker.  No user or name for that day means no allocation.
    Ties: latest (obs_datetime, obs_id), then lowest username, a live name
    before a voided one, then the highest name id.  `obs` may hold the observations
    of the persons wanted; all are searched for child obs.
    """
    cand = (_live_allocations(t, codes, obs)
            .filter(F.col("encounter_id").isNull() & F.col("comments").isNull()
                    & in_days("obs_datetime", params.start, params.monitoring))
            .select(*ALLOCATION_COLUMNS))
    marked = mark_parents(cand, t.obs, ["site"], "obs_id", "obs_group_id", "_parent")
    users = _users(t)
    names = (t.person_name.select("site", F.col("person_id").alias("user_person_id"), "person_name_id",
                                  "given_name", "middle_name", "family_name", F.col("voided").alias("name_voided"))
             .join(users.select("site", "user_person_id"), ["site", "user_person_id"], "left_semi"))
    # Few accounts per site: with their names they are one small table, and no allocation is shuffled by worker.
    named = small(users.join(names, ["site", "user_person_id"], "left").withColumn("_tk", text_key("system_id")).drop("system_id"))
    rows = (marked.withColumn("_tk", text_key("value_text"))
            .join(named, ["site", "_tk"], "left"))
    best = pick_on_last_day(
        rows, ["site", "person_id"], "obs_datetime", ~F.col("_parent"), F.col("person_name_id").isNotNull(),
        [descending("obs_datetime"), -F.col("obs_id"), nulls_last("username"), F.col("username"),
         F.col("name_voided"), -F.col("person_name_id")],
        ["username", "given_name", "middle_name", "family_name"])
    return best.select("site", "person_id", F.col("day").alias("allocationDate"),
                       F.col("username").alias("allocatedToUserName"),
                       full_name("given_name", "middle_name", "family_name").alias("allocatedToPersonName"))


def allocation_reporting_period(allocation: DataFrame) -> DataFrame:
    return allocation.select("site", "person_id", "allocationDate",
                             reporting_period("allocationDate").alias("periodo_alocacao"))


def worker_allocation_load(allocation: DataFrame) -> DataFrame:
    """Distinct allocated persons per worker and reporting month (NULL username is a group)."""
    return (allocation.withColumn("periodo_alocacao", reporting_period("allocationDate"))
            .groupBy("site", "allocatedToUserName", "periodo_alocacao")
            .agg(F.count_distinct("person_id").alias("n_patients")))


def not_found_events(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """(site, person_id, _events): each not-found reason of a person, under any question,
    with the last day it was recorded in the window (no allocation is earlier)."""
    reasons = (t.obs.filter(live() & F.col("value_coded").isin(*codes.not_found_labels)
                            & in_days("obs_datetime", params.start, params.monitoring))
               .select("site", "person_id", decode("value_coded", codes.not_found_labels).alias("label"),
                       F.to_date("obs_datetime").alias("day")))
    return events_by_key(reasons, ["site", "person_id"], "label", "day")


def with_not_found_reasons(rows: DataFrame, events: DataFrame, contact: str = "conviventePersonId",
                           since: str = "allocationDate") -> DataFrame:
    """Adds notFoundReason: the contact's distinct reasons recorded from `since` on."""
    ev = events.select("site", F.col("person_id").alias(contact), "_events")
    return (rows.join(ev, ["site", contact], "left")
            .withColumn("notFoundReason", labels_since(F.col("_events"), F.col(since))).drop("_events"))


def not_found_reasons(contacts: DataFrame, allocation: DataFrame, t: Extracts,
                      params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """Per index-contact pair: the contact's distinct not-found reasons since the index
    patient's allocation day, whatever the question; NULL without allocation or reason."""
    pairs = (contacts.select("site", "patient_id", "conviventePersonId").distinct()
             .join(allocation.select("site", F.col("person_id").alias("patient_id"), "allocationDate"),
                   ["site", "patient_id"], "left"))
    out = with_not_found_reasons(pairs, not_found_events(t, params, codes))
    return out.select("site", "patient_id", "conviventePersonId", "notFoundReason")
