"""People are found by name and birthdate with one error in either; all people here are made up."""

import datetime as dt

from kintrace.operators.matching import match_people

PEOPLE = "site string, person_id bigint, given string, family string, birthdate date"
BORN = dt.date(1990, 3, 5)


def _match(spark, people, entries):
    register = spark.createDataFrame([(i, *e) for i, e in enumerate(entries)], "n int, given string, family string, birthdate date")
    found = match_people(register, spark.createDataFrame(people, PEOPLE)).collect()
    assert len(found) == len(entries)
    return [(r.match_site, r.match_person_id) for r in sorted(found, key=lambda r: r.n)]


def test_one_error_in_names_or_birthdate_is_forgiven(spark):
    people = [("a", 1, " João ", "Machava", BORN), ("b", 1, "Ana", "Sitoe", BORN), ("b", 2, "Ana", "Cossa", dt.date(1980, 1, 31))]
    me, nobody = ("a", 1), (None, None)
    got = _match(spark, people, [
        ("JOAO", "MACHAVA", BORN), ("Machava", "Joao", BORN), ("Joao", "Mchava", BORN), ("Joao", "Maxhava", BORN), ("Joao", "Machavva", BORN),
        ("João", "Machava", dt.date(1990, 5, 3)), ("Mchava", "JOAO", dt.date(1990, 5, 3)),
        ("Joao", "Macuacua", BORN), ("Joao", "Machava", dt.date(1991, 3, 5)), (None, "Machava", BORN), ("Joao", " ", BORN), ("Joao", "Machava", None)])
    assert got == [me] * 7 + [nobody] * 5


def test_fewest_errors_win_and_ties_between_different_people_stay_open(spark):
    people = [("a", 2, "Ana", "Silva", BORN), ("a", 1, "Ana", "Selva", BORN), ("b", 7, "Rui", "Mata", BORN), ("a", 9, "Rui", "Mata", BORN)]
    got = _match(spark, people, [("Ana", "Silva", BORN), ("Ana", "Slva", BORN), ("Rui", "Mata", BORN), ("Rui", "Mata", BORN)])
    assert got == [("a", 2), (None, None), ("a", 9), ("a", 9)]


def test_empty_register_and_no_people(spark):
    assert _match(spark, [], [("Ana", "Silva", BORN)]) == [(None, None)]
    register = spark.createDataFrame([], "given string, family string, birthdate date")
    assert match_people(register, spark.createDataFrame([("a", 1, "Ana", "Silva", BORN)], PEOPLE)).count() == 0
