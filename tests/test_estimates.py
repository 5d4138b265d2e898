"""Estimated chances against a plain calculation, and the limits of what is released."""

import math

import numpy as np
from conftest import data_dir

from kintrace import jobs
from kintrace.operators.logistic import fit_logistic
from kintrace.plans.chances import contact_positive_chance
from kintrace.plans.nowcast import growth_until_complete
from kintrace.plans.release import release_in_rounds

REPORT = """us string, conviventePersonId bigint, allocatedToUserName string, personContactAge bigint, relationship int,
            hivTestResultId int, hivTestResultIdAfter int, local_teste string, notFoundReason string"""


def _slope(rows, w):
    """Slope of the penalised log loss at `w`; zero at the optimum only, as the loss is convex."""
    slope = np.array(w, float)
    for *x, yes in rows:
        x = np.array(x)
        slope += (1 / (1 + math.exp(-x @ w)) - yes) * x
    return slope


def test_fitted_weights_are_the_optimum(spark):
    rows = [(1.0, i % 7 / 7, float(i % 3 == 0), i % 5 < 2 or i % 3 == 0) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double, yes boolean")
    w = fit_logistic(df, ["a", "b", "c"], "yes")
    assert np.abs(_slope(rows, w)).max() < 1e-8
    assert np.allclose(w, fit_logistic(df.orderBy("b").repartition(5), ["a", "b", "c"], "yes"), atol=1e-9)


def test_fit_ends_for_a_separable_outcome_and_large_values(spark):
    rows = [(1.0, float(i * 100), i > 10) for i in range(20)]
    w = fit_logistic(spark.createDataFrame(rows, "a double, b double, yes boolean"), ["a", "b"], "yes")
    assert np.isfinite(w).all() and np.abs(_slope(rows, w)).max() < 1e-4


def test_without_tested_contacts_every_chance_is_even(spark):
    rows = [("s1", 1, "ana", 30, 21, None, None, None, None), ("s1", 2, None, None, 3, 664, None, "Comunidade", "Viajou"),
            ("s1", 3, None, 4, 3, None, 1067, None, None)]
    got = contact_positive_chance(spark.createDataFrame(rows, REPORT)).collect()
    assert sorted((r.conviventePersonId, r.chance) for r in got) == [(1, 0.5), (2, 0.5)]


def test_chances_follow_the_tested_contacts(spark):
    tested = [("s1", i, None, 30, 21, None, 703, None, None) for i in range(9)] + [
        ("s1", 10 + i, None, 5, 3, None, 664, None, None) for i in range(9)]
    waiting = [("s1", 100, "ana", 31, 21, None, None, None, None), ("s1", 101, "ana", 6, 3, None, None, None, None)]
    got = {r.conviventePersonId: r.chance for r in contact_positive_chance(spark.createDataFrame(tested + waiting, REPORT)).collect()}
    assert got[100] > 0.8 and got[101] < 0.2


def test_growth_is_a_product_over_delays_not_yet_seen(spark):
    # Of January's 10 tests 5 came a month late; February to October brought none.
    counts = spark.createDataFrame([(1, 0, 5), (1, 1, 5), (11, 0, 2), (12, 0, 4)], "month int, delay int, n bigint")
    got = {r.month: r.factor for r in growth_until_complete(counts).collect()}
    assert got[12] == 12 / 7 and got[11] == 1.0 and got[1] == 1.0 and len(got) == 12


def test_rare_descriptions_lose_values_until_they_are_shared(spark):
    rows = [("d", "a", "f", 1)] * 3 + [("d", "b", "f", 2)] * 2 + [("d", "b", None, 3), ("d", None, "m", 4), ("e", "a", "f", 5)]
    df = spark.createDataFrame(rows, "district string, site string, gender string, v int")
    got = release_in_rounds(df, ["district", "site", "gender"], ["site", "gender"], 3).collect()
    # The first three are shared as they are.  The other four only as people of district d; one of e is never shared.
    assert sorted(map(tuple, got), key=repr) == sorted([("d", "a", "f", 1)] * 3 + [("d", None, None, v) for v in (2, 2, 3, 4)], key=repr)


def test_released_descriptions_fit_five_contacts(spark):
    rows = jobs.index_case_deidentified(spark, str(data_dir() / "sf0.01"))
    sizes = [r["count"] for r in rows.groupBy("distrito", "us", "periodo_alocacao", "gender", "age_from").count().collect()]
    assert sizes and min(sizes) >= 5
