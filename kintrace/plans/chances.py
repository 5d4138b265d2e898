"""How likely a listed contact is to test positive, learnt from the contacts already tested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.config import CODES, Codes
from kintrace.operators.logistic import chance, fit_logistic
from kintrace.session import reliable

FEATURES = ("one", "age", "no_age", "child", "partner", "was_negative", "community", "not_found")


def contact_positive_chance(report: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Chance of a positive result for each listed contact without a follow-up test."""
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    age, result = F.col("personContactAge"), F.col("hivTestResultIdAfter")
    rows = reliable(report.select(
        "us", "conviventePersonId", "allocatedToUserName", result, F.lit(1.0).alias("one"),
        F.coalesce(age / 100, F.lit(0.0)).alias("age"), flag(age.isNull()).alias("no_age"),
        flag(age < codes.age_limit).alias("child"), flag(F.col("relationship") == codes.partner).alias("partner"),
        flag(F.col("hivTestResultId") == codes.negative).alias("was_negative"),
        flag(F.col("local_teste") == codes.place_labels[codes.community]).alias("community"),
        flag(F.col("notFoundReason").isNotNull()).alias("not_found")))
    tested = rows.filter(result.isin(codes.positive, codes.negative)).withColumn("positive", result == codes.positive)
    weights = fit_logistic(tested, FEATURES, "positive")
    return rows.filter(result.isNull()).select("us", "conviventePersonId", "allocatedToUserName", chance(weights, FEATURES).alias("chance"))
