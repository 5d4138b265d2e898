"""The contact follow-up line list per site, the consolidated report over all sites,
and the lists and summaries drawn from it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import live, reporting_period
from kintrace.operators.relations import union_distinct
from kintrace.operators.temporal import one_per_key
from kintrace.plans.allocation import index_allocation, not_found_events, with_not_found_reasons
from kintrace.plans.contacts import index_contacts, neighbours_of
from kintrace.plans.demographics import DEMOGRAPHIC_COLUMNS, contact_demographics, eligibility_rule
from kintrace.plans.index_cases import enrolled_index_patients, index_cases
from kintrace.plans.person_facts import FACT_COLUMNS, person_facts
from kintrace.schemas import INDEX_CASE
from kintrace.session import reliable
from kintrace.sources.extracts import Extracts
from kintrace.sources.site_meta import default_location, site_district, sites, small

LINE_LIST_COLUMNS = (
    "site", "patient_id", "data_aceita", "data_testagem", "local_teste", "indexOrigemCi", "conviventePersonId",
    "relationship", "relacionamentoComIndice", "hivTestResultId", "hivTestResult", "hivTestDate",
    "allocationDate", "allocatedToUserName", "allocatedToPersonName", "testOferred", "obsTesteOferedDate",
    "testAccepted", "obsTesteAcceptedDate", "nidContact", "hivTestResultIdAfter", "hivTestResultAfter",
    "hivTestDateAfter", "artStartDate", "notFoundReason", "referredHFName", *DEMOGRAPHIC_COLUMNS)

CONTACT_FACTS = ("baseline", "followup", "offered", "accepted", "identifier", "referral")
INDEX_FACTS = ("art_start",)


# People whose facts are sought by a filter on the scans; more of them would make a large broadcast.
FEW_PEOPLE = 1_000_000


@dataclass
class ReportStages:
    """The intermediate frames of one report run, for reuse by the derived reports."""

    cases: DataFrame
    contacts: DataFrame
    allocation: DataFrame
    line_list: DataFrame


def site_contact_line_list(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES,
                           only: DataFrame | None = None) -> DataFrame:
    return report_stages(t, params, codes, only).line_list


def listed_first() -> list[Column]:
    """Order of a contact's links; the report lists the first that passes its rules."""
    return [F.col("data_aceita").desc(), F.col("patient_id").asc(), F.col("relationship").asc(),
            F.col("relacionamentoComIndice").asc()]


def listable_links(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES,
                   only: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Index cases, their contacts, and the links that the list can hold: those of enrolled index patients.

    `only` (site, conviventePersonId) narrows the search to some contacts, and to
    the index patients they are linked to.
    """
    near = t
    if only is not None:
        index = neighbours_of(only.select("site", F.col("conviventePersonId").alias("person_id")), t, codes)
        near = t.using(encounter=t.encounter.join(index.withColumnRenamed("person_id", "patient_id"), ["site", "patient_id"], "left_semi"))
    cases = index_cases(near, params, codes)
    contacts = index_contacts(cases, t, codes)
    if only is not None:
        contacts = contacts.join(only, ["site", "conviventePersonId"], "left_semi")
    enrolled = enrolled_index_patients(t, params, codes).select("site", "patient_id")
    return cases, contacts, contacts.join(enrolled, ["site", "patient_id"], "left_semi")


def about(t: Extracts, people: DataFrame, few: int = FEW_PEOPLE) -> Extracts:
    """The extracts with only the rows about `people` (site, person_id), for facts about them.

    The people go to every scan, so rows about others fall away before any
    shuffle.  Beyond `few` people the extracts stay as they are: the facts are the
    same, and partial aggregates keep their shuffle small.
    """
    if people.count() > few:
        return t
    tables = {"obs": "person_id", "person": "person_id", "person_name": "person_id", "person_address": "person_id",
              "person_attribute": "person_id", "patient_identifier": "patient_id"}
    return t.using(**{n: t.table(n).join(F.broadcast(people.withColumnRenamed("person_id", c)), ["site", c], "left_semi")
                      for n, c in tables.items()})


def report_stages(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES,
                  only: DataFrame | None = None,
                  facts_of: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None, few: int = FEW_PEOPLE) -> ReportStages:
    """Builds the line list: one row per eligible contact of an index patient enrolled
    in the window, with every test, allocation and demographic fact.

    First the links that can be listed are found and stored.  All other stages then
    look only at the people in them: their facts come from one aggregate over
    `obs` (see `person_facts`), joined once by contact and once by index patient.
    `only` (site, conviventePersonId) gives the list of these contacts alone;
    `facts_of` may find the facts of people in another way; `few` is as in `about`.
    """
    cases, contacts, listed = listable_links(t, params, codes, only)
    listed = reliable(listed)
    people = reliable(listed.select("site", F.explode(F.array("patient_id", "conviventePersonId")).alias("person_id")).distinct())
    near = about(t, people, few)
    names = [*CONTACT_FACTS, *INDEX_FACTS]
    facts = reliable(person_facts(near, names, params, codes) if facts_of is None else facts_of(people, names))
    contact_cols = [c for n in CONTACT_FACTS for c in FACT_COLUMNS[n]]
    by_contact = facts.select("site", F.col("person_id").alias("conviventePersonId"), *contact_cols)
    by_index = facts.select("site", F.col("person_id").alias("patient_id"), "artStartDate")

    demo = contact_demographics(listed, near, params, codes, all_phones=False)
    rows = (demo.join(by_contact, ["site", "conviventePersonId"], "left")
            .filter(eligibility_rule(codes)))
    # One row per contact, chosen after filtering: the latest index form first.
    chosen = one_per_key(rows, ["site", "conviventePersonId"], listed_first())
    # Allocations are matched with all observations, since any may be their child.
    allocation = index_allocation(t, params, codes, near.obs)
    alloc = allocation.select("site", F.col("person_id").alias("patient_id"), "allocationDate",
                              "allocatedToUserName", "allocatedToPersonName")
    attached = (chosen
                .join(alloc, ["site", "patient_id"], "left")
                .join(by_index, ["site", "patient_id"], "left"))
    line = (with_not_found_reasons(attached, not_found_events(near, params, codes))
            .withColumn("hivTestResultAfter", F.coalesce("hivTestResultAfter", F.lit("")))
            .select(*LINE_LIST_COLUMNS))
    return ReportStages(cases, contacts, allocation, line)


def site_run_status(t: Extracts, line_list: DataFrame, codes: Codes = CODES,
                    failed: dict[str, str] | None = None) -> DataFrame:
    """Per site: 'ok', or 'failed', 'skipped' or 'empty' with the first failing check.  Counts only.

    `failed` names sites whose source could not be read, and why (see `stage_sites`).
    """
    counts = line_list.groupBy("site").agg(F.count(F.lit(1)).alias("_n"))
    loc = default_location(t.site_meta, codes).select("site", F.lit(True).alias("_loc"))
    dist = site_district(t.site_meta).select("site", F.lit(True).alias("_dist"))
    bad = t.site_meta.sparkSession.createDataFrame(list((failed or {}).items()), "site string, _bad string")
    s = (union_distinct(sites(t.site_meta), bad.select("site"))
         .join(small(bad), "site", "left").join(small(loc), "site", "left").join(small(dist), "site", "left")
         .join(counts, "site", "left"))
    skipped = F.when(F.col("_loc").isNull(), "no default location").when(F.col("_dist").isNull(), "no district")
    n = F.when(F.col("_bad").isNull() & skipped.isNull(), F.coalesce("_n", F.lit(0))).otherwise(0)
    status = F.when(F.col("_bad").isNotNull(), "failed").when(skipped.isNotNull(), "skipped").when(n == 0, "empty").otherwise("ok")
    reason = F.coalesce("_bad", skipped, F.when(n == 0, "no rows"))
    return s.select("site", status.alias("status"), reason.alias("reason"), n.cast("bigint").alias("n_rows"))


def report_rows(t: Extracts, line_list: DataFrame) -> DataFrame:
    """Line-list rows of the sites that pass the run checks, tagged with site, district
    and reporting month: every output column except id and sync_date."""
    dist = small(site_district(t.site_meta))
    ok_sites = small(default_location(t.site_meta).select("site"))
    return (line_list.join(ok_sites, "site", "left_semi").join(dist, "site", "inner")
            .withColumn("us", F.col("site"))
            .withColumn("periodo_alocacao", reporting_period("allocationDate")))


def conform(df: DataFrame, schema=INDEX_CASE) -> DataFrame:
    """Orders and types the columns as the published table declares them."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overdue_followup_contacts(report: DataFrame, params: ReportParams = DEFAULT_PARAMS,
                              grace_days: int = 31) -> DataFrame:
    """Contacts allocated at least a month before the monitoring date still without follow-up."""
    last_allocation = F.date_sub(F.lit(params.monitoring), grace_days)
    return (report.filter((F.col("allocationDate") <= last_allocation) & F.col("hivTestResultIdAfter").isNull())
            .select("us", "conviventePersonId", "patient_id", "allocatedToUserName",
                    F.datediff(F.lit(params.monitoring), F.col("allocationDate")).cast("bigint")
                    .alias("days_since_allocation")))


def followup_positive_not_on_treatment(line_list: DataFrame, t: Extracts, params: ReportParams = DEFAULT_PARAMS,
                                       codes: Codes = CODES) -> DataFrame:
    """Listed contacts with a positive follow-up test and no treatment start recorded."""
    treated = (t.obs.filter((F.col("concept_id") == codes.art_start) & live()
                            & (F.to_date("obs_datetime") <= F.lit(params.monitoring)))
               .select("site", F.col("person_id").alias("conviventePersonId")))
    return (line_list.filter(F.col("hivTestResultIdAfter") == codes.positive)
            .join(treated, ["site", "conviventePersonId"], "left_anti")
            .select("site", "conviventePersonId", "patient_id", "hivTestDateAfter"))


def report_summary_by_district(report: DataFrame, codes: Codes = CODES) -> DataFrame:
    after = F.col("hivTestResultIdAfter")
    return report.groupBy("distrito", "periodo_alocacao").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count(F.when(F.col("testOferred") == "Sim", 1)).alias("n_offered"),
        F.count(F.when(F.col("testAccepted") == "Sim", 1)).alias("n_accepted"),
        F.count(after).alias("n_followup"),
        F.count(F.when(after == codes.positive, 1)).alias("n_positive"))


def contact_cascade_by_worker(report: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Follow-up cascade of the listed contacts per field worker and reporting month:
    contacts, offered, accepted, with a follow-up result, positive, and not found.
    A contact without allocation forms the NULL worker and month group."""
    return _cascade(report, ["us", "allocatedToUserName", "periodo_alocacao"], codes)


def contact_followup_by_relationship(report: DataFrame, codes: Codes = CODES) -> DataFrame:
    """The same cascade per site, reporting month, relationship type and label, such as
    partners against children.  A missing month or label forms its own group."""
    return _cascade(report, ["us", "periodo_alocacao", "relationship", "relacionamentoComIndice"], codes)


def _cascade(report: DataFrame, by: list[str], codes: Codes) -> DataFrame:
    after = F.col("hivTestResultIdAfter")
    return report.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count(F.when(F.col("testOferred") == "Sim", 1)).alias("n_offered"),
        F.count(F.when(F.col("testAccepted") == "Sim", 1)).alias("n_accepted"),
        F.count(after).alias("n_followup"),
        F.count(F.when(after == codes.positive, 1)).alias("n_positive"),
        F.count("notFoundReason").alias("n_not_found"))


# What a column of the published table holds: characters, bytes of long texts, or the largest number.
TEXT_SIZES = {
    "local_teste": 255, "indexOrigemCi": 255, "allocatedToUserName": 255, "us": 255, "periodo_alocacao": 255, "distrito": 255,
    "notFoundReason": 256, "allocatedToPersonName": 152, "personContactName": 152, "personIndexName": 152,
    "hivTestResultAfter": 125, "relacionamentoComIndice": 50, "hivTestResult": 50, "personContactGender": 50,
    "personIndexGender": 50, "nidIndex": 50, "telefone": 50, "testOferred": 3, "testAccepted": 3,
}
BYTE_SIZES = {"nidContact": 65535, "referredHFName": 65535, "indexAddress": 65535}
NUMBERS = {"patient_id": 2147483647, "conviventePersonId": 2147483647, "personContactId": 2147483647}


def index_case_load_check(report: DataFrame) -> DataFrame:
    """Whether every value of the report fits its column of the target table: per column
    the limit, the largest size or number found (NULL without values), and the rows above
    the limit.  One pass over the report; its single row is then turned into one per column."""
    sizes = [(c, n, F.char_length(c)) for c, n in TEXT_SIZES.items()]
    sizes += [(c, n, F.octet_length(c)) for c, n in BYTE_SIZES.items()]
    sizes += [(c, n, F.col(c)) for c, n in NUMBERS.items()]
    found = report.agg(*[F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("bigint").alias("size_limit"),
                                  F.max(v).cast("bigint").alias("largest"), F.count(F.when(v > n, 1)).alias("n_too_large")).alias(c)
                         for c, n, v in sizes])
    return found.select(F.inline(F.array(*[c for c, _, _ in sizes])))


def contact_testing_delay(report: DataFrame, within_days: int = 30) -> DataFrame:
    """Days from the index case's form to each listed contact's follow-up test, per site
    and reporting month: tested contacts, mean and longest delay, and those tested
    within `within_days` (a test before the form has a negative delay)."""
    delay = F.datediff(F.col("hivTestDateAfter"), F.to_date("data_aceita")).cast("bigint")
    rows = report.filter(F.col("hivTestDateAfter").isNotNull()).select("us", "periodo_alocacao", delay.alias("d"))
    return rows.groupBy("us", "periodo_alocacao").agg(
        F.count(F.lit(1)).alias("n_tested"), F.avg("d").alias("mean_delay_days"), F.max("d").alias("max_delay_days"),
        F.count(F.when(F.col("d").between(0, within_days), 1)).alias("n_within_30_days"))


def index_yield_by_origin(report: DataFrame, cases: DataFrame, districts: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Yield of contact testing per site with a district, originating service and test place of the index
    case: index patients (also those without a listed contact), listed contacts, those
    with a follow-up result, those positive, and the positive share of those followed
    up (NULL when none was)."""
    after = F.col("hivTestResultIdAfter")
    contacts = report.groupBy(F.col("us").alias("site"), "patient_id").agg(
        F.count(F.lit(1)).alias("c"), F.count(after).alias("f"), F.count(F.when(after == codes.positive, 1)).alias("p"))
    origins = cases.groupBy("site", "patient_id").agg(F.max(F.struct("indexOrigemCi", "local_teste")).alias("o"))
    out = (origins.join(small(districts), "site", "left_semi").join(contacts, ["site", "patient_id"], "left").fillna(0, ["c", "f", "p"])
           .groupBy(F.col("site").alias("us"), "o.indexOrigemCi", "o.local_teste")
           .agg(F.count(F.lit(1)).alias("n_index"), F.sum("c").alias("n_contacts"), F.sum("f").alias("n_followup"),
                F.sum("p").alias("n_positive")))
    return out.withColumn("positive_share",
                          F.when(F.col("n_followup") > 0, F.col("n_positive") / F.col("n_followup")))