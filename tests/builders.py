"""Small extracts built in the tests; every value in them is made up."""

import datetime as dt

from kintrace.schemas import EXTRACTS
from kintrace.sources.extracts import Extracts

UUID = "4f215536-f90d-4e0c-81e1-074047eecd68"
D = dt.datetime


def frame(spark, table, rows):
    schema = EXTRACTS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def site_meta_rows(site="s1", location=1, district="D1", with_location=True):
    rows = [
        {"kind": "encounter_type", "site": site, "ref_id": 35, "name": "Index form", "value": UUID},
        {"kind": "location", "site": site, "ref_id": location, "name": "Centro A"},
    ]
    if with_location:
        rows.append({"kind": "global_property", "site": site, "name": "default_location", "value": "centro a "})
    if district:
        rows.append({"kind": "org_unit", "site": site, "name": district})
    for ref, a, b in ((3, "Pai/Mãe", "Filho/Filha"), (9, "Parceiro", "Parceiro"), (21, "Cônjuge", "Cônjuge")):
        rows.append({"kind": "relationship_type", "site": site, "ref_id": ref, "name": f"{a}/{b}", "value": a,
                     "value_b": b})
    return rows


def extracts(spark, **tables):
    frames = {name: frame(spark, name, tables.get(name, [])) for name in EXTRACTS}
    return Extracts.from_frames(spark, frames)


def obs(obs_id, person, concept, when, coded=None, site="s1", **kw):
    row = {"obs_id": obs_id, "site": site, "person_id": person, "concept_id": concept, "obs_datetime": when,
           "value_coded": coded, "voided": 0, "location_id": 1, "date_created": when}
    row.update(kw)
    return row
