"""Declared schemas of the site extracts and of the published line list.

Ids are BIGINT and unique only within a site; timestamps are wall-clock
TIMESTAMP_NTZ; flags are INT 0/1.  `KEYS` gives each extract's row key: rows
equal in it are copies of one record, so deduplicating on the key is the same as
dropping exact duplicate rows, without shuffling the wide columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def struct(spec: str) -> T.StructType:
    """'a bigint, b string' -> StructType (all fields nullable)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


EXTRACTS: dict[str, T.StructType] = {
    "obs": struct(
        "obs_id bigint, site string, person_id bigint, concept_id int, encounter_id bigint, "
        "obs_datetime ntz, value_coded int, value_numeric double, value_text string, "
        "value_datetime ntz, obs_group_id bigint, comments string, location_id bigint, "
        "date_created ntz, voided int"),
    "encounter": struct(
        "encounter_id bigint, site string, patient_id bigint, encounter_type int, location_id bigint, "
        "encounter_datetime ntz, date_created ntz, voided int"),
    "person": struct(
        "person_id bigint, site string, gender string, birthdate date, birthdate_estimated int, "
        "dead int, voided int, date_created ntz"),
    "patient": struct("patient_id bigint, site string, voided int, date_created ntz"),
    "person_name": struct(
        "person_name_id bigint, site string, person_id bigint, given_name string, middle_name string, "
        "family_name string, preferred int, voided int"),
    "patient_identifier": struct(
        "patient_identifier_id bigint, site string, patient_id bigint, identifier string, "
        "identifier_type int, preferred int, voided int"),
    "person_address": struct(
        "person_address_id bigint, site string, person_id bigint, address1 string, address5 string, "
        "address6 string, preferred int, voided int"),
    "person_attribute": struct(
        "person_attribute_id bigint, site string, person_id bigint, person_attribute_type_id int, "
        "value string, voided int"),
    "relationship": struct(
        "relationship_id bigint, site string, person_a bigint, relationship int, person_b bigint, "
        "date_created ntz, voided int"),
    "cohort_member": struct(
        "cohort_member_id bigint, site string, cohort_id int, patient_id bigint, date_created ntz, "
        "voided int"),
    "users": struct(
        "user_id bigint, site string, system_id string, username string, person_id bigint, retired int"),
    "site_meta": struct("kind string, site string, ref_id bigint, name string, value string, value_b string"),
}

# Tables of a source database from which `site_meta` is built, and the list of organisation units.
SOURCE_TABLES: dict[str, T.StructType] = {
    "location": struct("site string, location_id bigint, name string"),
    "global_property": struct("site string, property string, property_value string"),
    "encounter_type": struct("site string, encounter_type_id bigint, name string, uuid string"),
    "relationship_type": struct("site string, relationship_type_id bigint, a_is_to_b string, b_is_to_a string"),
}
ORG_UNITS = struct("us_names string, orgunit_parent string")

# Row key of each extract (None: whole-row identity).
KEYS: dict[str, tuple[str, ...] | None] = {
    "obs": ("site", "obs_id"),
    "encounter": ("site", "encounter_id"),
    "person": ("site", "person_id"),
    "patient": ("site", "patient_id"),
    "person_name": ("site", "person_name_id"),
    "patient_identifier": ("site", "patient_identifier_id"),
    "person_address": ("site", "person_address_id"),
    "person_attribute": ("site", "person_attribute_id"),
    "relationship": ("site", "relationship_id"),
    "cohort_member": ("site", "cohort_member_id"),
    "users": ("site", "user_id"),
    "site_meta": None,
}

# Extracts that may deliver the same record more than once (exact copies).  The
# others hold each record once, so they need no de-duplication shuffle.
MAY_REPEAT = frozenset({"obs", "encounter", "relationship"})

# The published line list, in column order.
INDEX_CASE = struct(
    "id bigint, patient_id bigint, data_aceita ntz, data_testagem ntz, local_teste string, "
    "indexOrigemCi string, conviventePersonId bigint, relationship int, relacionamentoComIndice string, "
    "hivTestResultId int, hivTestResult string, hivTestDate date, allocationDate date, "
    "allocatedToUserName string, allocatedToPersonName string, testOferred string, "
    "obsTesteOferedDate ntz, testAccepted string, obsTesteAcceptedDate ntz, nidContact string, "
    "hivTestResultIdAfter int, hivTestResultAfter string, hivTestDateAfter date, artStartDate date, "
    "notFoundReason string, referredHFName string, personContactAge bigint, personContactName string, "
    "personIndexName string, personContactId bigint, personContactGender string, "
    "personIndexGender string, personIndexAge bigint, nidIndex string, indexAddress string, "
    "telefone string, us string, periodo_alocacao string, sync_date timestamp, distrito string")

# Column widths of the published table at a JDBC sink; long texts take the database's own text type.
INDEX_CASE_JDBC_TYPES = (
    "id BIGINT, patient_id BIGINT, data_aceita TIMESTAMP, data_testagem TIMESTAMP, "
    "local_teste VARCHAR(255), indexOrigemCi VARCHAR(255), conviventePersonId BIGINT, relationship INT, "
    "relacionamentoComIndice VARCHAR(50), hivTestResultId INT, hivTestResult VARCHAR(50), "
    "hivTestDate DATE, allocationDate DATE, allocatedToUserName VARCHAR(255), "
    "allocatedToPersonName VARCHAR(152), testOferred VARCHAR(3), obsTesteOferedDate TIMESTAMP, "
    "testAccepted VARCHAR(3), obsTesteAcceptedDate TIMESTAMP, "
    "hivTestResultIdAfter INT, hivTestResultAfter VARCHAR(125), hivTestDateAfter DATE, "
    "artStartDate DATE, notFoundReason VARCHAR(256), personContactAge BIGINT, "
    "personContactName VARCHAR(152), personIndexName VARCHAR(152), personContactId BIGINT, "
    "personContactGender VARCHAR(50), personIndexGender VARCHAR(50), personIndexAge BIGINT, "
    "nidIndex VARCHAR(50), telefone VARCHAR(50), us VARCHAR(255), "
    "periodo_alocacao VARCHAR(255), sync_date TIMESTAMP, distrito VARCHAR(255)")
