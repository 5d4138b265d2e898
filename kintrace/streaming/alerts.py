"""Alerts to field workers when a contact's first positive test streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kintrace.config import CODES, Codes
from kintrace.functions import live
from kintrace.session import reliable
from kintrace.streaming.obs_stream import trigger, use_rocksdb

ALERT = "site string, patient_id bigint, conviventePersonId bigint, allocatedToUserName string"


def positive_tests(obs: DataFrame, codes: Codes = CODES) -> DataFrame:
    """People with a live positive HIV result, one row per result."""
    found = live() & F.col("concept_id").isin(*codes.hiv_result) & (F.col("value_coded") == codes.positive)
    return obs.filter(found).select("site", F.col("person_id").alias("conviventePersonId"))


def watched_contacts(contacts: DataFrame, allocation: DataFrame, obs: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Contacts not known to be positive, one row per index patient and contact, with the worker in charge."""
    worker = allocation.select("site", F.col("person_id").alias("patient_id"), "allocatedToUserName")
    return (contacts.select("site", "patient_id", "conviventePersonId").distinct()
            .join(positive_tests(obs, codes), ["site", "conviventePersonId"], "left_anti")
            .join(worker, ["site", "patient_id"], "left"))


def start_positive_alerts(stream: DataFrame, watched: DataFrame, target: str, checkpoint: str, codes: Codes = CODES,
                          once: bool = True) -> StreamingQuery:
    """Writes one alert per watched contact and index patient to `target` when the contact turns positive.

    The state holds the people who turned positive, and the file sink commits each
    batch in its own log, so neither a repeated delivery nor a restart repeats or
    loses an alert.  An alert stays when the test is voided or corrected later.
    """
    use_rocksdb(stream.sparkSession)
    turned = positive_tests(stream, codes).dropDuplicates(["site", "conviventePersonId"])
    alerts = turned.join(reliable(watched), ["site", "conviventePersonId"])
    w = (alerts.select("site", "patient_id", "conviventePersonId", "allocatedToUserName").writeStream.format("parquet")
         .outputMode("append").option("checkpointLocation", checkpoint).option("path", target))
    return trigger(w, once).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ALERT).parquet(target)
