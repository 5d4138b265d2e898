"""Why the published line list leaves out a contact of an index patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import age_years
from kintrace.operators.temporal import one_per_key
from kintrace.plans.contacts import CONTACT_KEY, index_contacts
from kintrace.plans.demographics import eligibility_rule
from kintrace.plans.index_cases import enrolled_index_patients, index_cases
from kintrace.plans.line_list import listed_first
from kintrace.plans.person_facts import single_fact
from kintrace.session import reliable
from kintrace.sources.extracts import Extracts
from kintrace.sources.site_meta import site_district, small


def contact_listing_reasons(t: Extracts, params: ReportParams = DEFAULT_PARAMS, codes: Codes = CODES) -> DataFrame:
    """The first rule of the report that leaves out each contact; NULL where the link is listed.

    Rules in order: the site has no district; the index patient or the contact has no
    person row; the index patient is not enrolled; the contact's baseline test was
    positive, or negative (which partners may be); their ages; and last, the report
    lists the contact under another link.
    """
    people = t.person.select("site", "person_id", age_years("birthdate", params.as_of).alias("age"), F.lit(True).alias("known"))
    index = people.select("site", F.col("person_id").alias("patient_id"), F.col("age").alias("personIndexAge"),
                          F.col("known").alias("_index"))
    contact = people.select("site", F.col("person_id").alias("conviventePersonId"), F.col("age").alias("personContactAge"),
                            F.col("known").alias("_contact"))
    baseline = single_fact(t, "baseline", params, codes).select(
        "site", F.col("person_id").alias("conviventePersonId"), "hivTestResultId")
    enrolled = enrolled_index_patients(t, params, codes).select("site", "patient_id").distinct().withColumn("_enrolled", F.lit(True))
    district = small(site_district(t.site_meta).select("site", F.lit(True).alias("_district")))

    result = F.col("hivTestResultId")
    reason = (F.when(F.col("_district").isNull(), "no district")
              .when(F.col("_index").isNull() | F.col("_contact").isNull(), "no person")
              .when(F.col("_enrolled").isNull(), "not enrolled")
              .when(result == codes.positive, "baseline positive")
              .when((result == codes.negative) & (F.col("relationship") != codes.partner), "baseline negative")
              .when(~F.coalesce(eligibility_rule(codes), F.lit(False)), "ages"))
    rows = reliable(index_contacts(index_cases(t, params, codes), t, codes)
                    .join(index, ["site", "patient_id"], "left").join(enrolled, ["site", "patient_id"], "left")
                    .join(contact, ["site", "conviventePersonId"], "left").join(baseline, ["site", "conviventePersonId"], "left")
                    .join(district, "site", "left")
                    .select(*CONTACT_KEY, "data_aceita", reason.alias("reason")))

    link = ("patient_id", "relationship", "relacionamentoComIndice")
    listed = (one_per_key(rows.filter(F.col("reason").isNull()), ["site", "conviventePersonId"], listed_first())
              .select("site", "conviventePersonId", F.struct(*link).alias("_listed")))
    other = F.col("reason").isNull() & ~F.struct(*link).eqNullSafe(F.col("_listed"))
    return (rows.join(listed, ["site", "conviventePersonId"], "left")
            .select(*CONTACT_KEY, F.when(other, "other link").otherwise(F.col("reason")).alias("reason")))
