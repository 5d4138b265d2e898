"""Reports on a series of dates against single runs for each date."""

import datetime as dt
import tempfile

import pytest
from conftest import data_dir, rows_of_spark

from kintrace import ReportParams, jobs
from kintrace.plans.month_ends import month_ends, on_each_date
from kintrace.sources.extracts import Extracts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_date_equals_a_run_of_its_own(spark, folder):
    root, target = str(data_dir() / folder), f"{tempfile.mkdtemp(prefix='kintrace-test-', dir='/tmp')}/list"
    dates = [dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31)]
    got = jobs.index_case_month_ends(spark, root, target, dates)
    found = {d: rows_of_spark(got.filter(got.report_date == d), ("report_date",)) for d in dates}
    for d in dates[1:]:
        assert found[d] == rows_of_spark(jobs.index_case_report(spark, root, ReportParams.until(d)), ("id", "sync_date"))
    assert found[dates[2]][1] and found[dates[0]] != found[dates[2]]
    # Another run for one date leaves the others as they are.
    again = jobs.index_case_month_ends(spark, root, target, [dates[0]])
    assert {d: rows_of_spark(again.filter(again.report_date == d), ("report_date",)) for d in dates} == found


def test_month_ends():
    assert month_ends(2024)[:2] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)] and month_ends(2024)[-1] == dt.date(2024, 12, 31)


def test_copies_for_each_date_are_not_broadcast(spark):
    copies = on_each_date(Extracts(spark, str(data_dir() / "sf0.01")), month_ends(2024))
    joined = copies.person.join(copies.patient.select("site", "patient_id"), ["site"], "left_semi")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
