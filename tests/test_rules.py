"""Hand-computed cases of the report rules."""

import datetime as dt

from builders import D, extracts, obs, site_meta_rows
from pyspark.sql import functions as F

from kintrace import CODES, DEFAULT_PARAMS
from kintrace.functions import address, age_years, decode_or_blank, full_name, reporting_period, yes_no
from kintrace.operators.temporal import latest_obs
from kintrace.plans import allocation as al
from kintrace.plans import contacts as ct
from kintrace.plans import demographics as dm
from kintrace.plans import index_cases as ic
from kintrace.plans import person_facts as pf
from kintrace.plans.line_list import report_stages, site_run_status


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_day_is_chosen_before_validity(spark):
    # 664 on 2023-05-01, then an invalid answer on a later day: no baseline.
    t = extracts(spark, obs=[obs(1, 10, 23779, D(2023, 5, 1, 8), 664), obs(2, 10, 23780, D(2023, 6, 1, 8), 9999)])
    assert pf.single_fact(t, "baseline").count() == 0


def test_value_from_valid_row_time_from_day(spark):
    rows = [obs(1, 10, 23779, D(2023, 5, 1, 8), 664), obs(2, 10, 23779, D(2023, 5, 1, 9), 703),
            obs(3, 10, 23779, D(2023, 5, 1, 10), 9999)]
    t = extracts(spark, obs=rows)
    out = latest_obs(t.obs, ["site", "person_id"], ["value_coded"], F.col("value_coded").isin(703, 664, 1067))
    r = out.collect()[0]
    assert (r["value_coded"], r["last_time"], r["last_day"]) == (703, D(2023, 5, 1, 10), dt.date(2023, 5, 1))


def test_window_boundary_splits_baseline_and_followup(spark):
    rows = [obs(1, 10, 23779, D(2023, 12, 31, 23, 59, 59), 664), obs(2, 10, 23779, D(2024, 1, 1, 0, 0, 0), 703)]
    t = extracts(spark, obs=rows)
    assert collect(pf.single_fact(t, "baseline"), "hivTestResultId", "hivTestDate") == [(664, dt.date(2023, 12, 31))]
    fu = pf.single_fact(t, "followup")
    assert collect(fu, "hivTestResultIdAfter", "hivTestResultAfter") == [(703, "Positivo")]


def test_followup_on_baseline_day_is_dropped(spark):
    t = extracts(spark, obs=[obs(1, 10, 23779, D(2023, 11, 1, 8), 664)])
    assert pf.single_fact(t, "followup").count() == 0


def _index_form(eid, patient, when, site="s1", location=1):
    return {"encounter_id": eid, "site": site, "patient_id": patient, "encounter_type": 35, "location_id": location,
            "encounter_datetime": when, "date_created": when, "voided": 0}


def test_older_form_is_never_used(spark):
    t = extracts(spark, site_meta=site_meta_rows(),
                 patient=[{"patient_id": 5, "site": "s1", "voided": 0}],
                 encounter=[_index_form(100, 5, D(2024, 2, 1, 9)), _index_form(101, 5, D(2024, 3, 1, 9))],
                 obs=[obs(1, 5, 21155, D(2024, 2, 1, 9), 21154, encounter_id=100)])
    assert ic.index_cases(t).count() == 0
    assert collect(ic.latest_index_encounter(t), "encounter_id") == [(101,)]


def test_voided_patient_is_not_an_index_case(spark):
    t = extracts(spark, site_meta=site_meta_rows(),
                 patient=[{"patient_id": 5, "site": "s1", "voided": 1}],
                 encounter=[_index_form(100, 5, D(2024, 2, 1, 9))],
                 obs=[obs(1, 5, 21155, D(2024, 2, 1, 9), 6403, encounter_id=100)])
    assert ic.index_cases(t).count() == 0


def _users():
    # A made-up field-worker account and name.
    return [{"user_id": 1, "site": "s1", "system_id": "w-1", "username": "worker1", "person_id": 900, "retired": 0}]


def _names():
    return [{"person_name_id": 1, "site": "s1", "person_id": 900, "given_name": "Ana", "family_name": "Bela",
             "preferred": 1, "voided": 0}]


def test_allocation_text_matches_ignoring_case_and_trailing_space(spark):
    t = extracts(spark, users=_users(), person_name=_names(),
                 obs=[obs(1, 5, 1912, D(2024, 3, 5, 9), value_text="W-1 ")])
    r = al.index_allocation(t).collect()
    assert [(x["allocationDate"], x["allocatedToUserName"], x["allocatedToPersonName"]) for x in r] == [
        (dt.date(2024, 3, 5), "worker1", "Ana  Bela")]


def test_unknown_user_on_last_day_means_no_allocation(spark):
    rows = [obs(1, 5, 1912, D(2024, 3, 5, 9), value_text="w-1"), obs(2, 5, 1912, D(2024, 4, 5, 9), value_text="x-9")]
    t = extracts(spark, users=_users(), person_name=_names(), obs=rows)
    assert al.index_allocation(t).count() == 0
    assert collect(al.unmatched_allocations(t), "obs_id") == [(2,)]


def test_allocation_with_children_does_not_set_the_day(spark):
    rows = [obs(1, 5, 1912, D(2024, 3, 5, 9), value_text="w-1"),
            obs(2, 5, 1912, D(2024, 4, 5, 9), value_text="w-1"),
            obs(3, 5, 5089, D(2024, 4, 5, 9), obs_group_id=2)]
    t = extracts(spark, users=_users(), person_name=_names(), obs=rows)
    assert collect(al.index_allocation(t), "allocationDate") == [(dt.date(2024, 3, 5),)]


def test_reporting_period(spark):
    days = [dt.date(2024, 1, 20), dt.date(2024, 1, 21), dt.date(2024, 1, 30), dt.date(2024, 1, 31),
            dt.date(2025, 1, 30), dt.date(2024, 12, 21), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(reporting_period("d")).collect()]
    assert got == ["202401", "202402", "202402", "202403", "202503", "202501", None]


def test_ages_count_a_birthday_on_the_day(spark):
    df = spark.createDataFrame([(dt.date(2009, 12, 31),), (dt.date(2010, 1, 1),), (None,), (dt.date(2008, 2, 29),)],
                               "b date")
    got = [r[0] for r in df.select(age_years("b", dt.date(2024, 12, 31))).collect()]
    assert got == [15, 14, None, 16]
    feb = spark.createDataFrame([(dt.date(2008, 2, 29),)], "b date")
    assert feb.select(age_years("b", dt.date(2023, 2, 28))).first()[0] == 14
    assert feb.select(age_years("b", dt.date(2008, 2, 1))).first()[0] == 0


def test_blank_labels_names_and_addresses(spark):
    df = spark.createDataFrame([(None, "A", None, "B", None, None, None)],
                               "code int, g string, m string, f string, a6 string, a5 string, a1 string")
    r = df.select(decode_or_blank("code", CODES.followup_labels).alias("x"), yes_no("code").alias("y"),
                  full_name("g", "m", "f").alias("n"), full_name("m", "m", "m").alias("e"),
                  address("a6", "a5", "a1").alias("a")).first()
    assert (r["x"], r["y"], r["n"], r["e"], r["a"]) == ("", "Não", "A  B", "  ", "")


def test_blank_phone_does_not_count(spark):
    attrs = [{"person_attribute_id": 1, "site": "s1", "person_id": 5, "person_attribute_type_id": 9, "value": " ",
              "voided": 0},
             {"person_attribute_id": 2, "site": "s1", "person_id": 6, "person_attribute_type_id": 9, "value": "84 1",
              "voided": 0},
             {"person_attribute_id": 3, "site": "s1", "person_id": 6, "person_attribute_type_id": 9, "value": "82 2",
              "voided": 0}]
    t = extracts(spark, person_attribute=attrs)
    assert collect(dm.person_phone(t), "person_id", "telefone", "n_phones") == [(6, "84 1", 2)]


def _person(pid, birth, site="s1"):
    return {"person_id": pid, "site": site, "gender": "F", "birthdate": birth, "birthdate_estimated": 0, "dead": 0,
            "voided": 0}


def _eligible(spark, rel_type, index_birth, contact_birth, baseline=None):
    rows = [] if baseline is None else [obs(1, 6, 23779, D(2023, 5, 1, 8), baseline)]
    t = extracts(spark, person=[_person(5, index_birth), _person(6, contact_birth)], obs=rows,
                 site_meta=site_meta_rows())
    contacts = spark.createDataFrame([("s1", 5, 6, rel_type, "x")],
                                     "site string, patient_id bigint, conviventePersonId bigint, relationship int, "
                                     "relacionamentoComIndice string")
    return dm.eligible_contacts(contacts, pf.single_fact(t, "baseline"), t).count() == 1


def _born(age):
    return None if age is None else dt.date(2024 - age, 6, 1)


def test_age_gated_eligibility(spark):
    for idx, con in ((30, 14), (30, None), (14, 16)):
        assert _eligible(spark, 3, _born(idx), _born(con)), (idx, con)
    for idx, con in ((30, 15), (15, 40), (None, 5), (14, None)):
        assert not _eligible(spark, 3, _born(idx), _born(con)), (idx, con)


def test_partner_eligibility(spark):
    assert _eligible(spark, 21, _born(30), _born(30), baseline=664)
    assert not _eligible(spark, 21, _born(30), _born(30), baseline=703)
    assert not _eligible(spark, 3, _born(30), _born(10), baseline=664)


def _case_tables(site="s1", district="D1", with_location=True, links=(), contact_rows=()):
    return dict(
        site_meta=site_meta_rows(site, district=district, with_location=with_location),
        patient=[{"patient_id": 5, "site": site, "voided": 0}],
        encounter=[_index_form(100, 5, D(2024, 2, 1, 9), site)],
        cohort_member=[{"cohort_member_id": 1, "site": site, "cohort_id": 8, "patient_id": 5,
                        "date_created": D(2024, 2, 2), "voided": 0}],
        person=[_person(5, dt.date(1990, 1, 1), site), _person(6, dt.date(2015, 1, 1), site),
                _person(7, dt.date(1991, 1, 1), site)],
        relationship=[{"relationship_id": i, "site": site, "person_a": a, "relationship": r, "person_b": b,
                       "voided": 0} for i, (a, r, b) in enumerate(links)],
        obs=[obs(1, 5, 21155, D(2024, 2, 1, 9), 21154, site=site, encounter_id=100), *contact_rows],
    )


def test_repeated_and_reversed_links_give_one_contact_row(spark):
    t = extracts(spark, **_case_tables(links=[(6, 3, 5), (6, 3, 5), (5, 3, 6)]))
    k = ct.index_contacts(ic.index_cases(t), t)
    assert collect(k, "conviventePersonId", "relacionamentoComIndice") == [(6, "Filho/Filha"), (6, "Pai/Mãe")]
    line = report_stages(t).line_list
    assert collect(line, "conviventePersonId") == [(6,)]


def test_not_found_reasons_after_allocation(spark):
    rows = [obs(50, 5, 1912, D(2024, 3, 1, 9), value_text="w-1"),
            obs(51, 6, 2031, D(2024, 3, 2, 9), 2011), obs(52, 6, 4444, D(2024, 3, 3, 9), 1366),
            obs(53, 6, 2031, D(2024, 3, 4, 9), 2011), obs(54, 6, 2031, D(2024, 2, 1, 9), 2024)]
    tables = _case_tables(links=[(6, 3, 5)], contact_rows=rows)
    t = extracts(spark, users=_users(), person_name=_names(), **tables)
    k = ct.index_contacts(ic.index_cases(t), t)
    out = al.not_found_reasons(k, al.index_allocation(t), t)
    assert collect(out, "notFoundReason") == [("Viajou,Óbito",)]
    t2 = extracts(spark, **_case_tables(links=[(6, 3, 5)], contact_rows=rows[1:]))
    k2 = ct.index_contacts(ic.index_cases(t2), t2)
    assert collect(al.not_found_reasons(k2, al.index_allocation(t2), t2), "notFoundReason") == [(None,)]


def test_sites_with_same_ids_stay_apart(spark):
    a, b = _case_tables("s1", links=[(6, 3, 5)]), _case_tables("s2", links=[(6, 3, 5)])
    t = extracts(spark, **{k: a[k] + b[k] for k in a})
    assert collect(report_stages(t).line_list, "site", "conviventePersonId") == [("s1", 6), ("s2", 6)]


def test_sites_without_location_or_district_are_skipped(spark):
    a = _case_tables("s1", links=[(6, 3, 5)])
    b = _case_tables("s2", with_location=False, links=[(6, 3, 5)])
    c = _case_tables("s3", district=None, links=[(6, 3, 5)])
    t = extracts(spark, **{k: a[k] + b[k] + c[k] for k in a})
    status = site_run_status(t, report_stages(t).line_list)
    assert collect(status, "site", "status", "reason", "n_rows") == [
        ("s1", "ok", None, 1), ("s2", "skipped", "no default location", 0), ("s3", "skipped", "no district", 0)]


def test_params_default_to_the_reporting_year():
    assert (DEFAULT_PARAMS.start, DEFAULT_PARAMS.monitoring) == (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def test_contact_kept_from_older_eligible_link(spark):
    # Contact 6 (a child) is linked to index 5 (an adult, eligible) and to index 8, whose form is newer
    # but who is a child too, so that link fails the age rule and the older link supplies the row.
    tables = _case_tables(links=[(6, 3, 5), (6, 3, 8)])
    tables["patient"].append({"patient_id": 8, "site": "s1", "voided": 0})
    tables["encounter"].append(_index_form(101, 8, D(2024, 3, 1, 9)))
    tables["obs"].append(obs(2, 8, 21155, D(2024, 3, 1, 9), 6403, encounter_id=101))
    tables["cohort_member"].append({"cohort_member_id": 2, "site": "s1", "cohort_id": 8, "patient_id": 8,
                                    "date_created": D(2024, 3, 2), "voided": 0})
    tables["person"].append(_person(8, dt.date(2015, 6, 1)))
    t = extracts(spark, **tables)
    line = report_stages(t).line_list
    assert collect(line, "conviventePersonId", "patient_id") == [(6, 5)]
