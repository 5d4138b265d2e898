"""Batch load of raw site extracts into a typed, deduplicated table partitioned by site."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kintrace.schemas import EXTRACTS, KEYS


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_files(spark: SparkSession, paths: Sequence[str], table: str,
                with_site: bool = True) -> tuple[list[str], dict[str, str]]:
    """Splits extract paths into those whose stored schema is the declared one and the
    rejected ones with the reason.  Only file footers are read.  `with_site=False`
    checks per-site extracts, which carry no `site` column."""
    want = [f for f in _shape(EXTRACTS[table]) if with_site or f[0] != "site"]
    accepted, rejected = [], {}
    for p in paths:
        try:
            got = _shape(spark.read.parquet(p).schema)
        except Exception as err:
            rejected[p] = f"unreadable: {type(err).__name__}"
            continue
        if sorted(got) != sorted(want):
            missing = sorted(set(want) - set(got))
            extra = sorted(set(got) - set(want))
            rejected[p] = f"schema differs: missing {missing}, unexpected {extra}"
        else:
            accepted.append(p)
    return accepted, rejected


def load_extracts(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """Reads accepted extract files with the declared schema and drops copies."""
    frames = [spark.read.schema(EXTRACTS[table]).parquet(p) for p in paths]
    df = reduce(DataFrame.unionByName, frames)
    key = KEYS[table]
    return df.dropDuplicates(list(key)) if key else df.distinct()


def _load_log(target: str) -> str:
    return f"{target.rstrip('/')}/_loads"


def committed_loads(spark: SparkSession, target: str) -> list[str]:
    """Ids of the finished loads, one small row each; none for a new table."""
    try:
        return sorted(r[0] for r in spark.read.parquet(_load_log(target)).select("load_id").distinct().collect())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def add_load(df: DataFrame, target: str, table: str) -> str:
    """Adds the rows of `df` that the table lacks; returns the load's id.

    Rows whose key is already there are copies and stay out, so deliveries may be
    split, repeated or come in any order.  The new rows go to `site=.../load_id=...`
    folders (append only, nothing is removed), range-partitioned so that a task
    writes to few sites.  They count once the log names the load, after its data:
    a stopped load is never read, and its rerun adds the rows anew.
    """
    spark, key = df.sparkSession, list(KEYS[table] or df.columns)
    load_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    if committed_loads(spark, target):
        df = df.join(read_loaded(spark, target, table).select(*key), key, "left_anti")
    (df.repartitionByRange(*key).withColumn("load_id", F.lit(load_id)).write.mode("append")
     .partitionBy("site", "load_id").parquet(f"{target.rstrip('/')}/data"))
    spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").parquet(_load_log(target))
    return load_id


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The rows of all finished loads.  The filter names the loads, so folders of
    stopped ones are not read."""
    schema, loads = EXTRACTS[table], committed_loads(spark, target)
    if not loads:
        return spark.createDataFrame([], schema)
    data = (spark.read.schema(T.StructType([*schema.fields, T.StructField("load_id", T.StringType())]))
            .option("basePath", f"{target.rstrip('/')}/data").parquet(f"{target.rstrip('/')}/data"))
    return data.filter(F.col("load_id").isin(loads)).select(*schema.fieldNames())


def ingest(spark: SparkSession, paths: Sequence[str], table: str, target: str) -> dict[str, str]:
    """Loads extracts into `target`; returns the rejected paths with reasons.

    Rejected files change nothing: what was loaded before stays.
    """
    accepted, rejected = check_files(spark, paths, table)
    if accepted:
        add_load(load_extracts(spark, accepted, table), target, table)
    return rejected
