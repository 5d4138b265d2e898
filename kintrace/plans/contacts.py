"""The relationship graph: neighbours, distinct edges, contacts of index patients, reach and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.functions import live

from kintrace.config import CODES, Codes
from kintrace.operators.graph import connected_components, two_step_reach
from kintrace.operators.relations import join_per_key, oriented_edges
from kintrace.session import reliable
from kintrace.sources.extracts import Extracts
from kintrace.sources.site_meta import relationship_labels, small

INDEX_COLUMNS = ("site", "patient_id", "data_aceita", "data_testagem", "local_teste", "indexOrigemCi")
CONTACT_KEY = ("site", "patient_id", "conviventePersonId", "relationship", "relacionamentoComIndice")


def relationship_neighbours(t: Extracts) -> DataFrame:
    """Both directions of every stored link (voided and self links too), labelled by what
    the neighbour is to the person; NULL label for a type without a dictionary row."""
    rel = (t.relationship.select("site", "person_a", "person_b", "relationship")
           .join(small(relationship_labels(t.site_meta)), ["site", "relationship"], "left"))
    key = ["site", "person_id", "neighbour_id", "relationship", "label"]
    return oriented_edges(rel).select(*key).dropDuplicates(key)


def distinct_edges(t: Extracts) -> DataFrame:
    """Undirected (person_low, person_high, type) links with stored and live counts."""
    r = t.relationship
    return (r.groupBy("site", F.least("person_a", "person_b").alias("person_low"),
                      F.greatest("person_a", "person_b").alias("person_high"), "relationship")
            .agg(F.count(F.lit(1)).alias("n_stored"),
                 F.count_distinct(F.when(live(), F.col("relationship_id"))).alias("n_live")))


def neighbours_of(people: DataFrame, t: Extracts, codes: Codes = CODES) -> DataFrame:
    """Everyone whom a contact relationship links with `people` (site, person_id), either way round."""
    rel = t.relationship.filter(F.col("relationship").isin(*codes.contact_types))
    ends = F.explode(F.array(F.struct(F.col("person_a").alias("person_id"), F.col("person_b").alias("other")),
                             F.struct(F.col("person_b").alias("person_id"), F.col("person_a").alias("other"))))
    return (rel.select("site", ends.alias("_e")).select("site", "_e.person_id", "_e.other").join(people, ["site", "person_id"], "left_semi")
            .select("site", F.col("other").alias("person_id")).distinct())


def index_contacts(cases: DataFrame, t: Extracts, codes: Codes = CODES) -> DataFrame:
    """Contacts of each index patient through the contact relationship types.

    Voided and self links count.  The contact is labelled with what it is to the
    index; a type without a label row gives nothing.  Repeated or reversed copies
    of a link count once.
    """
    rel = (t.relationship.filter(F.col("relationship").isin(*codes.contact_types))
           .select("site", "person_a", "person_b", "relationship")
           .join(small(relationship_labels(t.site_meta)), ["site", "relationship"], "inner"))
    edges = (oriented_edges(rel)
             .select("site", F.col("person_id").alias("patient_id"),
                     F.col("neighbour_id").alias("conviventePersonId"), "relationship",
                     F.col("label").alias("relacionamentoComIndice")))
    # cases has one row per (site, patient_id), so its columns follow from the key.
    return (edges.join(cases.select(*INDEX_COLUMNS), ["site", "patient_id"])
            .dropDuplicates(list(CONTACT_KEY))
            .select(*INDEX_COLUMNS, "conviventePersonId", "relationship", "relacionamentoComIndice"))


def index_cases_without_contacts(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    return (cases.join(contacts.select("site", "patient_id"), ["site", "patient_id"], "left_anti")
            .select("site", "patient_id", "data_aceita"))


def contacts_per_index(cases: DataFrame, contacts: DataFrame, followup: DataFrame,
                       positive: int = CODES.positive) -> DataFrame:
    """Per index case: distinct contacts, those with a follow-up test, and those positive."""
    fu = followup.select("site", F.col("person_id").alias("conviventePersonId"), "hivTestResultIdAfter")
    per = (contacts.select("site", "patient_id", "conviventePersonId").distinct()
           .join(fu, ["site", "conviventePersonId"], "left")
           .groupBy("site", "patient_id")
           .agg(F.count(F.lit(1)).alias("n_contacts"),
                F.count("hivTestResultIdAfter").alias("n_followup"),
                F.count(F.when(F.col("hivTestResultIdAfter") == positive, 1)).alias("n_positive")))
    return (cases.select("site", "patient_id").join(per, ["site", "patient_id"], "left")
            .select("site", "patient_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_contacts", "n_followup", "n_positive")]))


def second_degree_contacts(cases: DataFrame, contacts: DataFrame, t: Extracts, codes: Codes = CODES) -> DataFrame:
    """People two links away from an index patient who are neither it nor a direct contact.

    via_count counts the distinct direct neighbours through which a person is reached.
    """
    rel = t.relationship.filter(F.col("relationship").isin(*codes.contact_types))
    walks = two_step_reach(cases, rel, ["site"], "patient_id")
    direct = contacts.select("site", F.col("patient_id").alias("start"),
                             F.col("conviventePersonId").alias("reached")).distinct()
    return (walks.filter(F.col("reached") != F.col("start"))
            .join(direct, ["site", "start", "reached"], "left_anti")
            .groupBy("site", F.col("start").alias("patient_id"), F.col("reached").alias("person_id"))
            .agg(F.count_distinct("via").alias("via_count")))


def contact_network_clusters(t: Extracts) -> DataFrame:
    """Connected components of the live relationship graph, per site.

    A component may hold most people of a site, so its size is joined apart from the others'.
    """
    links = t.relationship.filter(live()).select("site", "person_a", "person_b")
    labels = reliable(connected_components(links, ["site"], "person_a", "person_b"))
    size = F.count(F.lit(1))
    sizes = labels.groupBy("site", "label").agg(size.alias("component_size"), size.alias("n"))
    return (join_per_key(labels, sizes, ["site", "label"], "n")
            .select("site", F.col("node").alias("person_id"), F.col("label").alias("component_id"),
                    "component_size"))
