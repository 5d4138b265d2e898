"""Which rows of the line list a changed observation can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, Codes
from kintrace.plans.contacts import neighbours_of
from kintrace.sources.extracts import Extracts

OWNER = ("site", "obs_id")


def people_of(changed: DataFrame, before: DataFrame, after: DataFrame, t: Extracts) -> DataFrame:
    """(site, person_id) whose facts can differ between the observations `before` and `after`.

    `changed` (site, obs_id) names the observations that may differ.  They count for
    the person they are about, for the patient of the form they are on, and for the
    person of the observation they are part of; the old and the new version both.
    """
    ids = changed.select(*OWNER).distinct()
    versions = [obs.join(ids, list(OWNER), "left_semi").select("site", "person_id", "encounter_id", "obs_group_id") for obs in (before, after)]
    rows = versions[0].unionByName(versions[1]).distinct()
    forms = t.encounter.join(rows.select("site", "encounter_id"), ["site", "encounter_id"], "left_semi").select("site", F.col("patient_id").alias("person_id"))
    parents = rows.filter("obs_group_id is not null").select("site", F.col("obs_group_id").alias("obs_id")).distinct()
    owners = [obs.join(parents, list(OWNER), "left_semi").select("site", "person_id") for obs in (before, after)]
    return rows.select("site", "person_id").unionByName(forms).unionByName(owners[0]).unionByName(owners[1]).distinct()


def contacts_of(people: DataFrame, t: Extracts, codes: Codes = CODES) -> DataFrame:
    """(site, conviventePersonId) whose row can depend on `people`: they themselves, and everyone linked to them."""
    return people.unionByName(neighbours_of(people, t, codes)).distinct().withColumnRenamed("person_id", "conviventePersonId")
