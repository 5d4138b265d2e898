"""Observation streams: deduplicated ingest, the latest HIV result per person, and
running allocation counts.

Rows may arrive in any order, repeated, and long after their event time, so no
watermark drops anything: deduplication state keeps every (site, obs_id) seen
(in RocksDB, so on disk), and the
aggregates are monotone (a maximum, a count of distinct rows), so replaying a
micro-batch after a restart changes nothing.  Progress and state live in each
query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kintrace.config import CODES, DEFAULT_PARAMS, Codes, ReportParams
from kintrace.functions import live, reporting_period
from kintrace.schemas import EXTRACTS
from kintrace.session import RECOMMENDED_CONF
from kintrace.sources.changes import OBS_CHANGE, apply_versions, latest_versions

# Change logs of the two running results.
LATEST_TEST = ("site string, person_id bigint, "
               "w struct<day: date, ok: boolean, ts: timestamp_ntz, obs_id: bigint, value_coded: int>")
ALLOCATION_COUNTS = "site string, periodo_alocacao string, n_allocations bigint"


def obs_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None, recursive: bool = False,
               schema: StructType = EXTRACTS["obs"]) -> DataFrame:
    """Streams obs files arriving in `folder` with the declared schema.

    `recursive` also picks up files inside sub-folders (one folder per delivery).
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def use_rocksdb(spark: SparkSession) -> None:
    """State grows with every key seen, so it belongs on disk, not in executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, RECOMMENDED_CONF[key])


def trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_obs_ingest(stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Appends each (site, obs_id) once to a `site`-partitioned Parquet table.

    The file sink commits each micro-batch in its own log, so a restart neither
    loses nor repeats rows; the dedup state remembers keys across batches.
    """
    dedup = stream.dropDuplicates(["site", "obs_id"])
    use_rocksdb(stream.sparkSession)
    w = (dedup.writeStream.format("parquet").outputMode("append").partitionBy("site")
         .option("checkpointLocation", checkpoint).option("path", target))
    return trigger(w, once).start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(EXTRACTS["obs"]).parquet(target).select(*EXTRACTS["obs"].fieldNames())


def obs_table_stream(spark: SparkSession, table: str, schema: StructType = EXTRACTS["obs"]) -> DataFrame:
    """Streams an obs table, whether it is one Parquet file or a folder of part files.

    The last letter is given as a pattern, since the file source takes a single
    file only where a pattern matches it.
    """
    return obs_stream(spark, f"{table[:-1]}[{table[-1]}]", schema=schema)


def _read_log(spark: SparkSession, changelog: str, schema: str | StructType) -> DataFrame:
    """The change log; empty as long as no batch has written to it."""
    try:
        return spark.read.schema(schema).parquet(changelog)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append_batches(changelog: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changelog)
    return write


def start_latest_test(stream: DataFrame, changelog: str, checkpoint: str, params: ReportParams = DEFAULT_PARAMS,
                      codes: Codes = CODES, once: bool = True) -> StreamingQuery:
    """Keeps per (site, person) the latest-day HIV result state and appends every
    updated state to `changelog`; `latest_test_view` reads the current result."""
    hiv = (stream.filter(live() & F.col("concept_id").isin(*codes.hiv_result)
                         & (F.to_date("obs_datetime") <= F.lit(params.monitoring))))
    ok = F.coalesce(F.col("value_coded").isin(*codes.valid_results), F.lit(False))
    state = hiv.groupBy("site", "person_id").agg(
        F.max(F.struct(F.to_date("obs_datetime").alias("day"), ok.alias("ok"), F.col("obs_datetime").alias("ts"),
                       F.col("obs_id").alias("obs_id"), F.col("value_coded").alias("value_coded"))).alias("w"))
    use_rocksdb(stream.sparkSession)
    w = (state.writeStream.outputMode("update").foreachBatch(_append_batches(changelog))
         .option("checkpointLocation", checkpoint))
    return trigger(w, once).start()


def latest_test_view(spark: SparkSession, changelog: str) -> DataFrame:
    """Current result per person: the greatest state ever emitted (states only grow)."""
    cur = _read_log(spark, changelog, LATEST_TEST).groupBy("site", "person_id").agg(F.max("w").alias("w"))
    return cur.filter(F.col("w.ok")).select("site", "person_id", F.col("w.value_coded").alias("result"),
                                            F.col("w.day").alias("result_day"))


def start_allocation_counts(stream: DataFrame, changelog: str, checkpoint: str, codes: Codes = CODES,
                            once: bool = True) -> StreamingQuery:
    """Counts distinct live allocation obs per site and reporting month; every updated
    count is appended to `changelog`."""
    alloc = (stream.filter((F.col("concept_id") == codes.allocation) & live())
             .dropDuplicates(["site", "obs_id"])
             .withColumn("periodo_alocacao", reporting_period(F.to_date("obs_datetime"))))
    counts = alloc.groupBy("site", "periodo_alocacao").agg(F.count(F.lit(1)).alias("n_allocations"))
    use_rocksdb(stream.sparkSession)
    w = (counts.writeStream.outputMode("update").foreachBatch(_append_batches(changelog))
         .option("checkpointLocation", checkpoint))
    return trigger(w, once).start()


def allocation_counts_view(spark: SparkSession, changelog: str) -> DataFrame:
    """Current count per (site, month): the greatest count emitted (counts only grow)."""
    return (_read_log(spark, changelog, ALLOCATION_COUNTS).groupBy("site", "periodo_alocacao")
            .agg(F.max("n_allocations").alias("n_allocations")))


def start_obs_changes(stream: DataFrame, changelog: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Adds arriving observation versions to `changelog`, beside the loaded table.

    The table's own files stay as they are; `current_obs` puts the versions over them.
    A batch that is written again after a stop adds copies, which count once, and no
    state is kept, so a version may arrive however late.
    """
    w = stream.writeStream.foreachBatch(_append_batches(changelog)).option("checkpointLocation", checkpoint)
    return trigger(w, once).start()


def current_obs(obs: DataFrame, changelog: str) -> DataFrame:
    """The loaded table `obs` with the latest version of every changed or new observation."""
    return apply_versions(obs, latest_versions(_read_log(obs.sparkSession, changelog, OBS_CHANGE)))
