"""Per-site settings and dictionaries from `site_meta`.

Each result has at most a few rows per site, so it is small whatever the size of
the clinical tables; `small()` marks such frames for a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, Codes
from kintrace.operators.relations import text_key


def small(df: DataFrame) -> DataFrame:
    """Broadcast hint for a per-site dictionary (rows bounded by sites x dictionary size)."""
    return F.broadcast(df)


def site_dictionary(location: DataFrame, global_property: DataFrame, encounter_type: DataFrame, relationship_type: DataFrame,
                    org_units: DataFrame) -> DataFrame:
    """`site_meta` from the source databases' own tables (with a `site` column) and the organisation units."""
    def part(kind: str, df: DataFrame, site: str = "site", **columns) -> DataFrame:
        values = [columns.get(c, F.lit(None)) for c in ("ref_id", "name", "value", "value_b")]
        types = ("bigint", "string", "string", "string")
        return df.select(F.lit(kind).alias("kind"), F.col(site).alias("site"),
                         *[v.cast(t).alias(c) for v, t, c in zip(values, types, ("ref_id", "name", "value", "value_b"))])

    both = F.concat(F.coalesce("a_is_to_b", F.lit("")), F.lit("/"), F.coalesce("b_is_to_a", F.lit("")))
    return (part("location", location, ref_id=F.col("location_id"), name=F.col("name"))
            .unionByName(part("global_property", global_property, name=F.col("property"), value=F.col("property_value")))
            .unionByName(part("encounter_type", encounter_type, ref_id=F.col("encounter_type_id"), name=F.col("name"), value=F.col("uuid")))
            .unionByName(part("relationship_type", relationship_type, ref_id=F.col("relationship_type_id"), name=both,
                              value=F.col("a_is_to_b"), value_b=F.col("b_is_to_a")))
            .unionByName(part("org_unit", org_units, site="us_names", name=F.col("orgunit_parent")))
            .distinct())


def kind(site_meta: DataFrame, name: str) -> DataFrame:
    return site_meta.filter(F.col("kind") == name)


def default_location(site_meta: DataFrame, codes: Codes = CODES) -> DataFrame:
    """(site, location_id) of the location named by the site's default-location setting.

    Names compare ignoring case and trailing spaces; several matches give the
    lowest id; a site without the setting or a match has no row.
    """
    setting = (kind(site_meta, "global_property").filter(F.col("name") == codes.default_location_property)
               .select("site", text_key("value").alias("_tk")).distinct())
    locations = kind(site_meta, "location").select("site", F.col("ref_id").alias("location_id"),
                                                   text_key("name").alias("_tk"))
    return (locations.join(setting, ["site", "_tk"]).groupBy("site")
            .agg(F.min("location_id").alias("location_id")))


def one_district(units: DataFrame) -> DataFrame:
    """(site, distrito) from (site, distrito) pairs: a site with no district or with two
    different ones has no row, so it is skipped rather than duplicated."""
    u = units.select("site", "distrito").distinct()
    return (u.groupBy("site").agg(F.count("*").alias("_n"), F.min("distrito").alias("distrito"))
            .filter(F.col("_n") == 1).select("site", "distrito"))


def site_district(site_meta: DataFrame) -> DataFrame:
    """The district of each site from its `org_unit` rows."""
    return one_district(kind(site_meta, "org_unit").select("site", F.col("name").alias("distrito")))


def read_org_units(spark, path: str, fmt: str = "parquet", site_col: str = "us_names",
                   district_col: str = "orgunit_parent") -> DataFrame:
    """Reads a facility-to-district file (Parquet or CSV with a header) as (site, distrito),
    with the same one-district rule as `site_district`."""
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    units = reader.format(fmt).load(path)
    return one_district(units.select(F.col(site_col).alias("site"), F.col(district_col).alias("distrito")))


def index_form_types(site_meta: DataFrame, codes: Codes = CODES) -> DataFrame:
    """(site, encounter_type) of the index-testing form."""
    return (kind(site_meta, "encounter_type").filter(F.col("value") == codes.index_form_uuid)
            .select("site", F.col("ref_id").cast("int").alias("encounter_type")).distinct())


def relationship_labels(site_meta: DataFrame) -> DataFrame:
    """(site, relationship, a_is_to_b, b_is_to_a) per relationship type."""
    return (kind(site_meta, "relationship_type")
            .select("site", F.col("ref_id").cast("int").alias("relationship"),
                    F.col("value").alias("a_is_to_b"), F.col("value_b").alias("b_is_to_a")))


def sites(site_meta: DataFrame) -> DataFrame:
    return site_meta.select("site").distinct()
