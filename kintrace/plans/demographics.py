"""Current names, identifiers, addresses, phones and ages; demographics of index-contact
pairs; and the eligibility rule that depends on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import address, age_years, full_name, live, matches_any, present
from kintrace.operators.temporal import current_row
from kintrace.sources.extracts import Extracts

NO_NAME = "  "


def current_person_name(t: Extracts) -> DataFrame:
    names = t.person_name.filter(live())
    cur = current_row(names, ["site", "person_id"], "person_name_id", ["given_name", "middle_name", "family_name"])
    return cur.select("site", "person_id", "person_name_id",
                      full_name("given_name", "middle_name", "family_name").alias("full_name"))


def named_people(t: Extracts) -> DataFrame:
    """Given and family name of the current name, and birthdate, of everyone who has a person row and a name."""
    names = current_row(t.person_name.filter(live()), ["site", "person_id"], "person_name_id", ["given_name", "family_name"])
    return t.person.select("site", "person_id", "birthdate").join(names, ["site", "person_id"]).select(
        "site", "person_id", F.col("given_name").alias("given"), F.col("family_name").alias("family"), "birthdate")


def current_patient_identifier(t: Extracts) -> DataFrame:
    ids = t.patient_identifier.filter(live())
    return current_row(ids, ["site", "patient_id"], "patient_identifier_id", ["identifier"])


def current_person_address(t: Extracts) -> DataFrame:
    rows = t.person_address.filter(live())
    cur = current_row(rows, ["site", "person_id"], "person_address_id", ["address6", "address5", "address1"])
    return cur.select("site", "person_id", "person_address_id",
                      address("address6", "address5", "address1").alias("indexAddress"))


def phones(t: Extracts, codes: Codes = CODES) -> DataFrame:
    """Distinct qualifying phone values per person: live, typed phone, not blank."""
    a = t.person_attribute
    return (a.filter((F.col("person_attribute_type_id") == codes.phone_attribute_type)
                     & live() & present("value"))
            .select("site", "person_id", F.col("value").alias("telefone")).distinct())


def person_phone(t: Extracts, codes: Codes = CODES) -> DataFrame:
    return (phones(t, codes).groupBy("site", "person_id")
            .agg(F.max("telefone").alias("telefone"), F.count(F.lit(1)).alias("n_phones")))


def person_age(t: Extracts, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    # `person` holds each person once, so this is a projection, not a shuffle.
    return t.person.select("site", "person_id", age_years("birthdate", params.as_of).alias("age"))


def person_snapshot(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    key = ["site", "person_id"]
    people = t.person.select("site", "person_id", "gender", age_years("birthdate", params.as_of).alias("age"))
    ident = current_patient_identifier(t).select("site", F.col("patient_id").alias("person_id"), "identifier")
    return (people
            .join(current_person_name(t).select(*key, "full_name"), key, "left")
            .join(ident, key, "left")
            .join(current_person_address(t).select(*key, F.col("indexAddress").alias("address")), key, "left")
            .join(person_phone(t, codes).select(*key, "telefone"), key, "left")
            .select("site", "person_id", "gender", "age",
                    F.coalesce("full_name", F.lit(NO_NAME)).alias("full_name"), "identifier", "address",
                    "telefone"))


def _role(people: DataFrame, id_col: str, prefix: str) -> DataFrame:
    return people.select("site", F.col("person_id").alias(id_col),
                         F.col("gender").alias(f"person{prefix}Gender"), F.col("age").alias(f"person{prefix}Age"))


def pair_people(contacts: DataFrame, t: Extracts, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Index-contact rows whose two people both have a person row, with their gender and age."""
    people = t.person.select("site", "person_id", "gender", age_years("birthdate", params.as_of).alias("age"))
    return (contacts.join(_role(people, "patient_id", "Index"), ["site", "patient_id"])
            .join(_role(people, "conviventePersonId", "Contact"), ["site", "conviventePersonId"]))


def contact_demographics(contacts: DataFrame, t: Extracts, params: ReportParams = DEFAULT_PARAMS,
                         codes: Codes = CODES, all_phones: bool = True) -> DataFrame:
    """Ages, genders and names of both people, and the index patient's identifier,
    address and phone.  With `all_phones` there is one row per distinct phone of the
    index (or one with NULL); otherwise the greatest phone only."""
    names = current_person_name(t).select("site", "person_id", "full_name")
    ident = current_patient_identifier(t).select("site", "patient_id", F.col("identifier").alias("nidIndex"))
    addr = current_person_address(t).select("site", F.col("person_id").alias("patient_id"), "indexAddress")
    tel = phones(t, codes) if all_phones else person_phone(t, codes).select("site", "person_id", "telefone")
    base = pair_people(contacts, t, params)
    return (base
            .join(names.select("site", F.col("person_id").alias("patient_id"),
                               F.col("full_name").alias("personIndexName")), ["site", "patient_id"], "left")
            .join(names.select("site", F.col("person_id").alias("conviventePersonId"),
                               F.col("full_name").alias("personContactName")), ["site", "conviventePersonId"], "left")
            .join(ident, ["site", "patient_id"], "left")
            .join(addr, ["site", "patient_id"], "left")
            .join(tel.select("site", F.col("person_id").alias("patient_id"), "telefone"), ["site", "patient_id"], "left")
            .withColumn("personIndexName", F.coalesce("personIndexName", F.lit(NO_NAME)))
            .withColumn("personContactName", F.coalesce("personContactName", F.lit(NO_NAME)))
            .withColumn("personContactId", F.col("conviventePersonId")))


DEMOGRAPHIC_COLUMNS = ("personContactAge", "personContactName", "personIndexName", "personContactId",
                       "personContactGender", "personIndexGender", "personIndexAge", "nidIndex", "indexAddress",
                       "telefone")


def eligibility_rule(codes: Codes = CODES):
    """Keep rule: age-gated types need an untested baseline and an index-contact age gap
    across the limit; the any-age types need an untested or negative baseline."""
    result = F.col("hivTestResultId")
    untested = result.isNull() | result.isin(*codes.untested)
    rel = F.col("relationship")
    idx, con = F.col("personIndexAge"), F.col("personContactAge")
    lim = codes.age_limit
    return matches_any([
        [rel.isin(*codes.age_gated_types), untested, (idx < lim) & (con > lim)],
        [rel.isin(*codes.age_gated_types), untested, (idx > lim) & (con.isNull() | (con < lim))],
        [rel.isin(*codes.any_age_types), untested | (result == codes.negative)],
    ])


def eligible_contacts(contacts: DataFrame, baseline: DataFrame, t: Extracts,
                      params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    base = baseline.select("site", F.col("person_id").alias("conviventePersonId"), "hivTestResultId")
    rows = pair_people(contacts, t, params).join(base, ["site", "conviventePersonId"], "left")
    return rows.filter(eligibility_rule(codes)).select(
        "site", "patient_id", "conviventePersonId", "relationship", "relacionamentoComIndice",
        "hivTestResultId", "personIndexAge", "personContactAge")
