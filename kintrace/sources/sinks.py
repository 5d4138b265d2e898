"""Writers of the published line list.

A published table is a folder of plain Parquet files partitioned by site and load,
and a small table of runs beside it.  Each site shows the rows of its last finished
run (`read_published`): a load counts once the table of runs names it, which is one
small write after the rows.  So a stop at any point leaves the last complete list in
place, and an empty run does not replace it.  Nothing is ever deleted; old loads stay
until the operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kintrace.session import checkpoint_dir, reliable


def with_row_id(df: DataFrame, order: Sequence[str], out: str = "id", start: int = 1) -> DataFrame:
    """Adds ids start, start+1, ... in the order of the unique key `order`; a rerun over
    the same rows gives the same ids.

    The rows are range-partitioned and sorted on `order` (a distributed sort) and
    checkpointed, which fixes their partitions; each row's id is then the count
    of rows in earlier partitions plus its position in its own.  Only one count
    per partition passes through a single task, never the rows themselves.
    """
    checkpoint_dir(df.sparkSession)
    ranked = reliable(df.repartitionByRange(*order).sortWithinPartitions(*order))
    tagged = (ranked.withColumn("_p", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_p")
            .withColumn(out, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint"))
            .drop("_p", "_pos", "_off"))


def with_sync_date(df: DataFrame, now: dt.datetime | None = None, out: str = "sync_date") -> DataFrame:
    """Load time: the query's current timestamp, or a fixed one (tests, replays)."""
    return df.withColumn(out, F.lit(now).cast("timestamp") if now is not None else F.current_timestamp())


def replace_table(df: DataFrame, path: str | None = None, jdbc: Mapping[str, str] | None = None,
                  column_types: str | None = None, site: str | None = None) -> bool:
    """Replaces the target with `df` in one write; returns False and leaves the target as
    it is when `df` has no rows.

    A Parquet `path` gets the rows as its next run; with `site` it can also be
    refreshed site by site.  `jdbc` holds url, dbtable and connection options; the
    database table is dropped and recreated with `column_types`, so a stop during
    that write leaves it empty until the rerun.
    """
    if jdbc is None:
        load = write_load(df, path, site)
        rows = df.sparkSession.read.schema(LOADED).parquet(f"{path.rstrip('/')}/rows").filter(F.col("load") == load)
        sites = [r[0] for r in rows.select("part").distinct().collect()]
        if sites:
            log_run(df.sparkSession, path, load, {s: {} for s in {*sites, *current_loads(df.sparkSession, path)}})
        return bool(sites)
    staged = reliable(df)
    if staged.isEmpty():
        return False
    w = staged.write.mode("overwrite").format("jdbc")
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in jdbc.items():
        w = w.option(k, v)
    w.save()
    return True


# -- published tables ---------------------------------------------------------------

COUNTS = ("insert", "update", "delete", "keep")
LOADED = "part string, load string"
# One row per run and site: the load that holds its rows (null if they did not change), what it did, and what it was made from.
RUNS = "run int, part string, load string, insert long, update long, delete long, keep long, inputs string, finished_at timestamp"


def _part(site: str | None) -> Column:
    """The folder name of a site; the sign keeps Spark from taking a number or date for one."""
    return F.lit("=") if site is None else F.concat(F.lit("="), F.col(site))


def write_load(df: DataFrame, target: str, site: str | None = None) -> str:
    """Adds the rows of `df` to the table's files and returns the load's name.  Readers don't see them before `log_run`."""
    load = f"load-{uuid.uuid4().hex}"
    df.withColumns({"part": _part(site), "load": F.lit(load)}).write.mode("append").partitionBy("part", "load").parquet(f"{target.rstrip('/')}/rows")
    return load


def runs(spark: SparkSession, target: str) -> DataFrame:
    """What each finished run did, per site; no rows for a new table."""
    try:
        return spark.read.schema(RUNS).parquet(f"{target.rstrip('/')}/runs")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS)


def last_run(spark: SparkSession, target: str) -> int:
    return runs(spark, target).agg(F.max("run")).first()[0] or 0


def log_run(spark: SparkSession, target: str, load: str, sites: Mapping[str, Mapping[str, object]]) -> None:
    """Finishes a run: from now on its `sites` show the rows of `load`, or keep theirs where `kept` is set."""
    number, now = last_run(spark, target) + 1, dt.datetime.now()
    rows = [(number, part, None if r.get("kept") else load, *(int(r.get(c, 0)) for c in COUNTS), r.get("inputs"), now) for part, r in sites.items()]
    spark.createDataFrame(rows, RUNS).coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/runs")


def current_loads(spark: SparkSession, target: str) -> dict[str, str]:
    """The load that each site shows; one entry per site."""
    last = runs(spark, target).filter("load is not null").groupBy("part").agg(F.max_by("load", "run").alias("load"))
    return {r.part: r.load for r in last.collect()}


def read_published(spark: SparkSession, target: str, sites: Collection[str] | None = None) -> DataFrame | None:
    """The published table, or the rows of some sites; None before the first row.  Only the files of current loads are read."""
    loads = {p: x for p, x in current_loads(spark, target).items() if sites is None or p[1:] in sites}
    if not loads:
        return None
    try:
        rows = spark.read.parquet(f"{target.rstrip('/')}/rows")
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None  # no run had any rows
    by_load: dict[str, list[str]] = {}
    for part, load in loads.items():
        by_load.setdefault(load, []).append(part)
    current = F.lit(False)
    for load, parts in by_load.items():
        current = current | ((F.col("load") == load) & F.col("part").isin(parts))
    return rows.filter(current).drop("part", "load")


def outdated_sites(spark: SparkSession, target: str, inputs: Mapping[str, str]) -> list[str]:
    """The sites whose rows were not made from `inputs`, those that `inputs` lacks included."""
    last = runs(spark, target).filter("inputs is not null").groupBy("part").agg(F.max_by("inputs", "run").alias("inputs"))
    known = {r.part[1:]: r.inputs for r in last.collect()}
    return sorted(s for s in {*known, *inputs} if s not in inputs or known.get(s) != inputs[s])


def refresh(rows: DataFrame, target: str, keys: Sequence[str], site: str, order: Sequence[str],
            now: dt.datetime | None = None, sites: Collection[str] | None = None,
            inputs: Mapping[str, str] | None = None, scope: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merges a fresh result into the published table `target`, keyed by `keys`.

    `rows` is the whole result of `sites` (all unless given), or with `scope` that of
    the keys in `scope` alone; everything else stays as it is.  New keys are inserted
    with new ids after the current maximum, changed rows are updated (same id, new
    sync_date), vanished keys are deleted, and unchanged rows keep id and sync_date.
    Only sites with a changed row are written anew.  `inputs` is kept per site, for
    `outdated_sites`.  Returns (table, changes); `changes` counts the actions of this
    run per `site`, `runs` has those of all runs.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    values = [c for c in rows.columns if c not in keys]
    table = read_published(spark, target)
    if table is None:
        table = rows.limit(0).withColumns({"id": F.lit(0).cast("bigint"), "sync_date": stamp})
    old = table if sites is None else table.filter(F.col(site).isin(list(sites)))
    if scope is not None:
        old = old.join(scope, list(keys), "left_semi")
    before = old.select(*keys, F.struct(*values).alias("_old"), F.col("id").alias("_id"), F.col("sync_date").alias("_sync"))
    same = F.struct(*values).eqNullSafe(F.col("_old"))
    action = (F.when(F.col("_new").isNull(), "delete").when(F.col("_id").isNull(), "insert").when(same, "keep").otherwise("update"))
    merged = reliable(rows.withColumn("_new", F.lit(True)).join(before, list(keys), "full_outer").withColumn("_action", action).drop("_old"))
    changes = reliable(merged.groupBy(site).pivot("_action", list(COUNTS)).count().na.fill(0))
    done = {r[site]: r.asDict() for r in changes.collect()}
    changed = [s for s, r in done.items() if r["insert"] + r["update"] + r["delete"]]

    kept = (merged.filter(F.col("_action").isin("keep", "update"))
            .withColumns({"id": F.col("_id"), "sync_date": F.when(F.col("_action") == "keep", F.col("_sync")).otherwise(stamp)}))
    first = (table.agg(F.max("id")).first()[0] or 0) + 1
    new = with_row_id(merged.filter(F.col("_action") == "insert"), [site, *order], start=first).withColumn("sync_date", stamp)
    columns = [*rows.columns, "id", "sync_date"]
    out = kept.select(*columns).unionByName(new.select(*columns)).filter(F.col(site).isin(changed))
    if scope is not None:
        out = out.unionByName(table.filter(F.col(site).isin(changed)).join(scope, list(keys), "left_anti").select(*columns))
    # Sorted by site, so that a task writes to few folders.
    load = write_load(out.repartitionByRange(site, *order), target, site)
    known = {*done, *(inputs or {})} | {*(sites or [])}
    log_run(spark, target, load, {f"={s}": {**done.get(s, {}), "kept": s not in changed, "inputs": (inputs or {}).get(s)} for s in known})
    now_there = read_published(spark, target)
    return (out.limit(0) if now_there is None else now_there), changes
