"""Properties: the latest-day rule against brute force, key uniqueness, independence
from partitioning and from running sites together or apart, and plan shape."""

import datetime as dt
from functools import reduce

import pyspark.sql.functions as F
import pytest
from builders import extracts, obs
from conftest import data_dir, rows_of_spark
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kintrace import jobs
from kintrace.functions import reporting_period
from kintrace.operators.temporal import latest_obs
from kintrace.plans import line_list as ll
from kintrace.schemas import EXTRACTS
from kintrace.sources.extracts import Extracts

VALID = (703, 664, 1067)

obs_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 6), st.integers(0, 3), st.sampled_from([703, 664, 1067, 9999, None])),
    min_size=1, max_size=25)


def brute_latest(rows):
    """rows: (obs_id, person, day offset, hour, answer); the latest-day rule by hand."""
    out = {}
    for person in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == person]
        last = max(r[2] for r in mine)
        valid = [r for r in mine if r[2] == last and r[4] in VALID]
        if valid:
            best = max(valid, key=lambda r: (r[3], r[0]))
            out[person] = (best[4], dt.date(2023, 1, 1) + dt.timedelta(days=last),
                           max(dt.datetime(2023, 1, 1) + dt.timedelta(days=last, hours=r[3]) for r in mine
                               if r[2] == last))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(obs_rows)
def test_latest_day_rule_matches_brute_force(spark, raw):
    rows = [(i, p, d, h, a) for i, (p, d, h, a) in enumerate(raw, start=1)]
    rows = rows + rows[: len(rows) // 3]  # exact copies must not matter
    data = [obs(i, p, 23779, dt.datetime(2023, 1, 1) + dt.timedelta(days=d, hours=h), a) for i, p, d, h, a in rows]
    t = extracts(spark, obs=data)
    got = latest_obs(t.obs, ["site", "person_id"], ["value_coded"], F.col("value_coded").isin(*VALID))
    assert {r["person_id"]: (r["value_coded"], r["last_day"], r["last_time"]) for r in got.collect()} == \
        brute_latest(rows)


@given(st.dates(dt.date(1990, 1, 1), dt.date(2040, 12, 31)))
@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_period_never_precedes_its_month(spark, d):
    p = spark.createDataFrame([(d,)], "d date").select(reporting_period("d")).first()[0]
    month = d.year * 12 + d.month
    got = int(p[:4]) * 12 + int(p[4:])
    assert month <= got <= month + 2
    assert (got == month) == (d.day < 21)


@pytest.fixture(scope="module")
def sf001():
    return str(data_dir() / "sf0.01")


def test_one_row_per_contact(spark, sf001):
    line = jobs.site_contact_line_list(spark, sf001)
    assert line.count() == line.select("site", "conviventePersonId").distinct().count()


def _frames(spark, root, transform):
    return {t: transform(spark.read.parquet(f"{root}/{t}.parquet")) for t in EXTRACTS}


def test_result_does_not_depend_on_partitioning(spark, sf001):
    shuffled = Extracts.from_frames(spark, _frames(spark, sf001, lambda df: df.repartition(13).orderBy(F.rand(7))))
    a = jobs.site_contact_line_list(spark, sf001)
    b = ll.site_contact_line_list(shuffled)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_all_sites_together_equal_each_site_alone(spark, sf001):
    together = jobs.site_contact_line_list(spark, sf001)
    sites = [r["site"] for r in together.select("site").distinct().orderBy("site").limit(4).collect()]
    alone = [ll.site_contact_line_list(Extracts.from_frames(
        spark, _frames(spark, sf001, lambda df, s=s: df.filter(F.col("site") == s)))) for s in sites]
    union = reduce(lambda x, y: x.unionByName(y), alone)
    part = together.filter(F.col("site").isin(*sites))
    assert rows_of_spark(part) == rows_of_spark(union)


PLAN_QUERIES = ("index_case_report", "site_contact_line_list", "latest_observation", "contact_not_found_reasons",
                "second_degree_contacts", "referential_check", "testing_cascade_by_month")


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm_and_avoid_products(spark, name):
    df = getattr(jobs, name)(spark, str(data_dir() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_obs_scans_push_question_filters(spark):
    df = jobs.site_contact_line_list(spark, str(data_dir() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "obs.parquet" in line]
    assert scans
    for line in scans:
        assert "PushedFilters: [" in line
        pushed = line.split("PushedFilters: [")[1].split("]")[0]
        assert "concept_id" in pushed or "value_coded" in pushed or "obs_group_id" in pushed, line


def test_lag_quantiles_are_within_one_percent_of_rank(spark, sf001):
    import bisect

    est = {r["site"]: r for r in jobs.approx_entry_lag_quantiles(spark, sf001).collect()}
    obs = (spark.read.parquet(f"{sf001}/obs.parquet").filter("voided = 0")
           .select("site", "obs_id", "obs_datetime", "date_created").dropDuplicates(["site", "obs_id"]))
    lags = {}
    for r in obs.collect():
        lags.setdefault(r["site"], []).append((r["date_created"] - r["obs_datetime"]).total_seconds() / 3600)
    assert set(est) == set(lags)
    for site, values in lags.items():
        values.sort()
        n = len(values)
        assert est[site]["n_obs"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            v = est[site][col]
            lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (site, q)


def test_line_list_plan_has_no_duplicated_subplans(spark):
    # Each shared stage (index cases, allocation, person facts) is planned once; duplicated
    # subplans showed up as several times this many shuffles.
    df = jobs.site_contact_line_list(spark, str(data_dir() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 32
    assert plan.count("FileScan parquet") <= 32


def brute_followup(rows, start=dt.date(2024, 1, 1)):
    """rows: (obs_id, person, day, hour, answer); baseline and follow-up by hand."""
    def latest(mine):
        if not mine:
            return None
        last = max(r[2] for r in mine)
        valid = [r for r in mine if r[2] == last and r[4] in VALID]
        return (max(valid, key=lambda r: (r[3], r[0]))[4], last) if valid else None

    out = {}
    for person in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == person]
        base = latest([r for r in mine if r[2] < start])
        fu = latest(mine)
        if fu and (base is None or fu[1] > base[1]):
            out[person] = fu
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-3, 3), st.integers(0, 3),
                          st.sampled_from([703, 664, 1067, 9999, None])), min_size=1, max_size=20))
def test_fused_followup_matches_brute_force(spark, raw):
    from kintrace.plans.person_facts import single_fact

    rows = [(i, p, dt.date(2024, 1, 1) + dt.timedelta(days=d), h, a) for i, (p, d, h, a) in enumerate(raw, start=1)]
    data = [obs(i, p, 23780, dt.datetime.combine(d, dt.time(h)), a) for i, p, d, h, a in rows]
    t = extracts(spark, obs=data)
    got = single_fact(t, "followup")
    assert {r["person_id"]: (r["hivTestResultIdAfter"], r["hivTestDateAfter"]) for r in got.collect()} == \
        brute_followup(rows)
