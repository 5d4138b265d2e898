"""Runnable jobs: each takes a session and the folder holding the site extracts
("{root}/{table}.parquet") and returns the result as a DataFrame.  Jobs that publish,
load or stream, and those that cut lineage, run Spark jobs when called.

Report dates default to the 2024 reporting year (window 2024-01-01 to
2024-12-31, ages on 2024-12-31); pass `params` for another run, for example
`ReportParams.today()` for a live one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.operators.matching import match_people
from kintrace.plans import affected as af
from kintrace.plans import allocation as al
from kintrace.plans import chances as ch
from kintrace.plans import contacts as ct
from kintrace.plans import demographics as dm
from kintrace.plans import index_cases as ic
from kintrace.plans import line_list as ll
from kintrace.plans import listing as ls
from kintrace.plans import monitoring as mo
from kintrace.plans import month_ends as me
from kintrace.plans import nowcast as nc
from kintrace.plans import person_facts as pf
from kintrace.plans import release as rl
from kintrace.plans import rounds as ro
from kintrace.sources import site_meta as sm
from kintrace.schemas import EXTRACTS, INDEX_CASE, INDEX_CASE_JDBC_TYPES, ORG_UNITS, SOURCE_TABLES
from kintrace.session import reliable, scratch_path
from kintrace.sources.changes import OBS_CHANGE, apply_versions, latest_versions, site_fingerprints
from kintrace.sources.extracts import Extracts
from kintrace.sources.ranges import source_read_ranges as read_ranges
from kintrace.sources.sinks import (last_run, log_run, outdated_sites, read_published, refresh, replace_table, runs, with_row_id,
                                    with_sync_date, write_load)
from kintrace.sources.staging import Source, stage_sites


def _t(spark: SparkSession, root: str) -> Extracts:
    return Extracts(spark, root)


# -- site settings ------------------------------------------------------------------

def default_location(spark: SparkSession, root: str, codes: Codes = CODES) -> DataFrame:
    return sm.default_location(_t(spark, root).site_meta, codes)


def site_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The per-site dictionary, `site_meta`, from the source databases' own tables and the organisation units in `root`."""
    tables = {**SOURCE_TABLES, "org_units": ORG_UNITS}
    return sm.site_dictionary(**{n: spark.read.schema(s).parquet(f"{root.rstrip('/')}/{n}.parquet") for n, s in tables.items()})


def site_district(spark: SparkSession, root: str) -> DataFrame:
    return sm.site_district(_t(spark, root).site_meta)


# -- index patients -----------------------------------------------------------------

def latest_index_encounter(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ic.latest_index_encounter(_t(spark, root), params)


def index_form_pivot(spark: SparkSession, root: str) -> DataFrame:
    return ic.index_form_pivot(_t(spark, root))


def index_cases(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ic.index_cases(_t(spark, root), params)


def enrolled_index_patients(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ic.enrolled_index_patients(_t(spark, root), params)


def index_cases_by_origin(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return mo.index_cases_by_origin(ic.index_cases(_t(spark, root), params))


def index_testing_rounds(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ro.index_testing_rounds(_t(spark, root), params)


# -- relationship graph -------------------------------------------------------------

def relationship_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return ct.relationship_neighbours(_t(spark, root))


def distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    return ct.distinct_edges(_t(spark, root))


def index_contacts(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    return ct.index_contacts(ic.index_cases(t, params), t)


def index_cases_without_contacts(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    cases = ic.index_cases(t, params)
    return ct.index_cases_without_contacts(cases, ct.index_contacts(cases, t))


def contacts_per_index(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    cases = ic.index_cases(t, params)
    return ct.contacts_per_index(cases, ct.index_contacts(cases, t), pf.single_fact(t, "followup", params))


def second_degree_contacts(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    cases = ic.index_cases(t, params)
    return ct.second_degree_contacts(cases, ct.index_contacts(cases, t), t)


def contact_network_clusters(spark: SparkSession, root: str) -> DataFrame:
    return ct.contact_network_clusters(_t(spark, root))


# -- per-person observation facts ---------------------------------------------------

def latest_observation(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.latest_observation(_t(spark, root), params)


def contact_baseline_test(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "baseline", params)


def contact_followup_test(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "followup", params)


def contact_test_offered(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "offered", params)


def contact_test_accepted(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "accepted", params)


def contact_identifier(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "identifier", params)


def index_art_start(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "art_start", params)


def contact_latest_not_found(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "not_found", params)


def contact_referral(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.single_fact(_t(spark, root), "referral", params)


def contact_test_history(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return pf.contact_test_history(_t(spark, root), params)


# -- allocation ---------------------------------------------------------------------

def leaf_allocations(spark: SparkSession, root: str) -> DataFrame:
    return al.leaf_allocations(_t(spark, root))


def allocation_user_match(spark: SparkSession, root: str) -> DataFrame:
    return al.allocation_user_match(_t(spark, root))


def unmatched_allocations(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return al.unmatched_allocations(_t(spark, root), params)


def index_allocation(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return al.index_allocation(_t(spark, root), params)


def allocation_reporting_period(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return al.allocation_reporting_period(al.index_allocation(_t(spark, root), params))


def worker_allocation_load(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return al.worker_allocation_load(al.index_allocation(_t(spark, root), params))


def contact_not_found_reasons(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    contacts = ct.index_contacts(ic.index_cases(t, params), t)
    return al.not_found_reasons(contacts, al.index_allocation(t, params), t, params)


# -- demographics and eligibility ---------------------------------------------------

def current_person_name(spark: SparkSession, root: str) -> DataFrame:
    return dm.current_person_name(_t(spark, root))


def current_patient_identifier(spark: SparkSession, root: str) -> DataFrame:
    return dm.current_patient_identifier(_t(spark, root))


def current_person_address(spark: SparkSession, root: str) -> DataFrame:
    return dm.current_person_address(_t(spark, root))


def person_phone(spark: SparkSession, root: str) -> DataFrame:
    return dm.person_phone(_t(spark, root))


def person_age(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return dm.person_age(_t(spark, root), params)


def person_snapshot(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return dm.person_snapshot(_t(spark, root), params)


def contact_demographics(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    contacts = ct.index_contacts(ic.index_cases(t, params), t)
    return dm.contact_demographics(contacts, t, params).select(
        "site", "patient_id", "conviventePersonId", "relationship", "relacionamentoComIndice",
        *dm.DEMOGRAPHIC_COLUMNS)


def eligible_contacts(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    contacts = ct.index_contacts(ic.index_cases(t, params), t)
    return dm.eligible_contacts(contacts, pf.single_fact(t, "baseline", params), t, params)


def contact_listing_reasons(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ls.contact_listing_reasons(_t(spark, root), params)


def person_register_match(spark: SparkSession, root: str, register: DataFrame) -> DataFrame:
    """Finds the people of an outside register (given, family, birthdate) in the records of all sites."""
    return match_people(register, dm.named_people(_t(spark, root)))


# -- line list and report -----------------------------------------------------------

def site_contact_line_list(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ll.site_contact_line_list(_t(spark, root), params)


def site_run_status(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    return ll.site_run_status(t, ll.site_contact_line_list(t, params))


def _report(t: Extracts, params: ReportParams) -> DataFrame:
    """The report's rows, without the ids and load time that publishing adds."""
    return ll.report_rows(t, ll.site_contact_line_list(t, params))


def _publish(rows: DataFrame, now, **target) -> bool:
    report = ll.conform(with_sync_date(with_row_id(rows, ["us", "conviventePersonId"]), now))
    return replace_table(report, column_types=INDEX_CASE_JDBC_TYPES, site="us", **target)


def index_case_report(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS, now=None,
                      target: str | None = None) -> DataFrame:
    """Publishes the consolidated line list in its 40-column layout and reads the table back.

    The table at `target` (a new scratch folder unless given) is replaced in one
    write, and only when the report has rows; else its last version stays.
    """
    target = target or scratch_path(spark, "index_case_report")
    _publish(_report(_t(spark, root), params), now, path=target)
    table = read_published(spark, target)
    return table if table is not None else spark.createDataFrame([], INDEX_CASE)


def publish_index_case(spark: SparkSession, sources: dict[str, Source], target: str | None = None,
                       jdbc: dict[str, str] | None = None, params: ReportParams = DEFAULT_PARAMS,
                       now=None) -> tuple[DataFrame, bool]:
    """The whole run: stage every site's source on its own (folders, paths or databases),
    build the report over the sites that could be read, and replace the published
    table in one write when it has rows.  Returns the log of all sites (see
    `site_run_status`) and whether the table was written.
    """
    t, failed = stage_sites(spark, sources)
    line = reliable(ll.site_contact_line_list(t, params))
    written = _publish(ll.report_rows(t, line), now, **({"path": target} if jdbc is None else {"jdbc": jdbc}))
    return ll.site_run_status(t, line, failed=failed), written


def index_case_month_ends(spark: SparkSession, root: str, target: str | None = None,
                          dates: Sequence[dt.date] = tuple(me.month_ends(DEFAULT_PARAMS.monitoring.year))) -> DataFrame:
    """The report's rows for each report date, published by date and read back.

    A run over an existing `target` replaces its own `dates` and leaves the others as they are.
    """
    target = target or scratch_path(spark, "index_case_month_ends")
    load = write_load(me.index_cases_on_dates(_t(spark, root), dates).withColumn("_date", F.col("report_date").cast("string")), target, "_date")
    log_run(spark, target, load, {f"={d}": {} for d in dates})
    rows = read_published(spark, target)
    columns = [f for f in INDEX_CASE.fields if f.name not in ("id", "sync_date")]
    if rows is None:
        return spark.createDataFrame([], StructType([StructField("report_date", DateType()), *columns]))
    return rows.select("report_date", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in columns])


def followup_positive_not_on_treatment(spark: SparkSession, root: str,
                                       params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    return ll.followup_positive_not_on_treatment(ll.site_contact_line_list(t, params), t, params)


def overdue_followup_contacts(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ll.overdue_followup_contacts(_report(_t(spark, root), params), params)


def report_summary_by_district(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ll.report_summary_by_district(_report(_t(spark, root), params))


def contact_cascade_by_worker(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ll.contact_cascade_by_worker(_report(_t(spark, root), params))


def contact_followup_by_relationship(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ll.contact_followup_by_relationship(_report(_t(spark, root), params))


def index_case_load_check(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ll.index_case_load_check(_report(_t(spark, root), params))


def contact_testing_delay(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ll.contact_testing_delay(_report(_t(spark, root), params))


def index_yield_by_origin(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    t = _t(spark, root)
    return ll.index_yield_by_origin(_report(t, params), ic.index_cases(t, params), sm.site_district(t.site_meta))


def contact_positive_chance(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return ch.contact_positive_chance(_report(_t(spark, root), params))


def index_case_deidentified(spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    return rl.index_case_deidentified(_report(_t(spark, root), params))


# -- load checks and monitoring -----------------------------------------------------

def last_visit_per_patient(spark: SparkSession, root: str) -> DataFrame:
    return mo.last_visit_per_patient(_t(spark, root))


def testing_cascade_by_month(spark: SparkSession, root: str) -> DataFrame:
    return mo.testing_cascade_by_month(_t(spark, root))


def obs_entry_lag(spark: SparkSession, root: str) -> DataFrame:
    return mo.obs_entry_lag(_t(spark, root))


def test_count_nowcast(spark: SparkSession, root: str) -> DataFrame:
    return nc.test_count_nowcast(_t(spark, root))


def obs_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return mo.obs_monthly_volume(_t(spark, root))


def approx_tested_persons_by_month(spark: SparkSession, root: str) -> DataFrame:
    return mo.approx_tested_persons_by_month(_t(spark, root))


def approx_entry_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return mo.approx_entry_lag_quantiles(_t(spark, root))


def referential_check(spark: SparkSession, root: str) -> DataFrame:
    return mo.referential_check(_t(spark, root))


def extract_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return mo.extract_row_counts(_t(spark, root))


def source_read_ranges(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return read_ranges({name: t.table(name) for name in EXTRACTS})


# -- loads and streams --------------------------------------------------------------

def _obs_path(root: str) -> str:
    return f"{root.rstrip('/')}/obs.parquet"


def obs_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads the obs extract into a site-partitioned table (a new folder under the
    checkpoint folder unless `target` is given) and reads it back."""
    from kintrace.sources.ingest import ingest, read_loaded
    target = target or scratch_path(spark, "obs_ingest")
    rejected = ingest(spark, [_obs_path(root)], "obs", target)
    if rejected:
        raise ValueError(f"rejected extracts: {rejected}")
    return read_loaded(spark, target, "obs")


def obs_stream_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Streams the obs files under `root` into a deduplicated table until caught up."""
    from kintrace.streaming import obs_stream as st
    base = target or scratch_path(spark, "obs_stream_ingest")
    q = st.start_obs_ingest(st.obs_table_stream(spark, _obs_path(root)), f"{base}/table", f"{base}/_checkpoint")
    q.awaitTermination()
    return st.read_ingested(spark, f"{base}/table")


def obs_stream_latest_test(spark: SparkSession, root: str, target: str | None = None,
                           params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    from kintrace.streaming import obs_stream as st
    base = target or scratch_path(spark, "obs_stream_latest_test")
    q = st.start_latest_test(st.obs_table_stream(spark, _obs_path(root)), f"{base}/changes", f"{base}/_checkpoint",
                             params)
    q.awaitTermination()
    return st.latest_test_view(spark, f"{base}/changes")


def allocation_stream_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from kintrace.streaming import obs_stream as st
    base = target or scratch_path(spark, "allocation_stream_counts")
    q = st.start_allocation_counts(st.obs_table_stream(spark, _obs_path(root)), f"{base}/changes",
                                   f"{base}/_checkpoint")
    q.awaitTermination()
    return st.allocation_counts_view(spark, f"{base}/changes")


def obs_stream_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads obs, streams the delivered changes (obs_change) until caught up, and returns the current observations."""
    from kintrace.streaming import obs_stream as st
    base = target or scratch_path(spark, "obs_stream_changes")
    obs = obs_ingest(spark, root, f"{base}/table")
    stream = st.obs_table_stream(spark, f"{root.rstrip('/')}/obs_change.parquet", OBS_CHANGE)
    st.start_obs_changes(stream, f"{base}/changes", f"{base}/_checkpoint").awaitTermination()
    return st.current_obs(obs, f"{base}/changes")


def positive_test_alerts(spark: SparkSession, root: str, target: str | None = None,
                         params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Streams the delivered changes until caught up and returns all alerts sent so far:
    one per index patient and contact whose first positive test came with the changes."""
    from kintrace.streaming import alerts, obs_stream as st
    base, t = target or scratch_path(spark, "positive_test_alerts"), _t(spark, root)
    watched = alerts.watched_contacts(ct.index_contacts(ic.index_cases(t, params), t), al.index_allocation(t, params), t.obs)
    stream = st.obs_table_stream(spark, f"{t.root}/obs_change.parquet", OBS_CHANGE)
    alerts.start_positive_alerts(stream, watched, f"{base}/alerts", f"{base}/_checkpoint").awaitTermination()
    return alerts.read_alerts(spark, f"{base}/alerts")


def _merge(rows: DataFrame, target: str, **what) -> DataFrame:
    rows = rows.select(*[c for c in INDEX_CASE.fieldNames() if c not in ("id", "sync_date")])
    return refresh(rows, target, ["us", "conviventePersonId"], "us", ["conviventePersonId"], **what)[0]


def index_case_incremental_refresh(spark: SparkSession, root: str, target: str | None = None,
                                   params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Merges the current report into the published table `target` and returns the table.

    Only sites whose extracts changed since the last run are computed again.
    """
    t, target = _t(spark, root), target or scratch_path(spark, "index_case")
    inputs = {site: f"{params} {what}" for site, what in site_fingerprints(t).items()}
    sites = outdated_sites(spark, target, inputs)
    return ll.conform(_merge(_report(t.only(sites), params), target, sites=sites, inputs=inputs))


def index_case_changes(spark: SparkSession, root: str, target: str | None = None,
                       params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Publishes the list for obs, refreshes it once per later delivery of obs_change, and
    returns how many rows each run inserted, updated and deleted per site.

    A delivery's observations are followed through the relationship graph to the
    contacts whose row they can reach; only these are computed again.  A run counts
    once it is finished, so a rerun over `target` goes on after the last one.
    """
    target = target or scratch_path(spark, "index_case_changes")
    t = _t(spark, root)
    changes = spark.read.schema(OBS_CHANGE).parquet(f"{t.root}/obs_change.parquet")
    nights = sorted(r[0] for r in changes.select("delivery").distinct().collect())
    if not last_run(spark, target):
        _merge(_report(t, params), target)

    def upto(night: int | None) -> DataFrame:
        return t.obs if night is None else apply_versions(t.obs, reliable(latest_versions(changes.filter(F.col("delivery") <= night))))

    for run in range(last_run(spark, target), len(nights) + 1):
        before, after = (upto(n) for n in ([None, *nights][run - 1], nights[run - 1]))
        people = reliable(af.people_of(changes.filter(F.col("delivery") == nights[run - 1]), before, after, t))
        reached = reliable(af.contacts_of(people, t))
        now = t.using(obs=after)
        rows = ll.report_rows(now, ll.site_contact_line_list(now, params, only=reached))
        _merge(rows, target, scope=reached.withColumnRenamed("site", "us"))
    counts = {"insert": "inserted", "update": "updated", "delete": "deleted"}
    return (runs(spark, target).filter(" + ".join(counts) + " > 0")
            .select((F.col("run") - 1).alias("run"), F.substring("part", 2, 1 << 30).alias("us"), *[F.col(a).alias(b) for a, b in counts.items()]))
