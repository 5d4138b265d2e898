"""Staging of each site's own source, so that a damaged one harms no other."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kintrace.schemas import EXTRACTS
from kintrace.session import scratch_path
from kintrace.sources.extracts import Database, Extracts

# A site's source: the folder of its extracts, a path for each table, or its database.
Source = str | Mapping[str, str] | Database
MISSING, COLUMNS, ROWS = "missing table", "wrong columns", "unreadable rows"
# Sites staged at the same time; Spark shares the executors among their jobs.
AT_ONCE = 8


def _open(spark: SparkSession, source: Source, table: str, site: str) -> DataFrame:
    if isinstance(source, Database):
        return source.read(spark, table, site)
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet" if isinstance(source, str) else source[table])


def _stage(spark: SparkSession, site: str, source: Source, folder: str) -> str | None:
    """Copies a site's tables to `folder`; returns what is wrong with the source, if anything."""
    frames = {}
    for table, schema in EXTRACTS.items():
        want = {(f.name, f.dataType.simpleString()) for f in schema.fields if f.name != "site"}
        try:
            df = _open(spark, source, table, site)
        except (AnalysisException, KeyError) as err:
            return MISSING if isinstance(err, KeyError) or err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") else COLUMNS
        except Exception:  # a database or file system that can't be reached, or a file without a footer
            return ROWS
        if {(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name != "site"} != want:
            return COLUMNS
        frames[table] = df.withColumn("site", F.lit(site)).select(*schema.fieldNames())
    for table, df in frames.items():
        try:
            df.write.parquet(f"{folder}/{table}")
        except Exception:  # whatever a source's rows do to its job, the other sites go on
            return ROWS
    return None


def stage_sites(spark: SparkSession, sources: Mapping[str, Source]) -> tuple[Extracts, dict[str, str]]:
    """Reads every site's source once, in Spark jobs of its own, and keeps those that can be read whole.

    Opening a file shows its columns, not whether its rows are sound; so all rows are
    copied to the shared scratch folder before the report counts on them.  Returns the
    extracts of the good sites and {site: reason} for the others.
    """
    base = scratch_path(spark, "staged")
    folders = {site: f"{base}/{i}" for i, site in enumerate(sources)}
    with ThreadPoolExecutor(AT_ONCE) as pool:
        found = dict(zip(sources, pool.map(lambda s: _stage(spark, s, sources[s], folders[s]), sources)))
    good = [folders[s] for s, reason in found.items() if reason is None]
    frames = {t: spark.read.schema(schema).parquet(*[f"{f}/{t}" for f in good]) for t, schema in EXTRACTS.items()} if good else {}
    return Extracts.from_frames(spark, frames), {s: reason for s, reason in found.items() if reason}
