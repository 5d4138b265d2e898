"""New, corrected and voided observations that are delivered after the obs extract.

Each delivered row is a whole version of one observation.  The version with the latest
`changed_at` counts, ties to the highest delivery; rows of the extract are older than
any delivered version.  So the order and number of deliveries make no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kintrace.schemas import EXTRACTS, KEYS
from kintrace.sources.extracts import Extracts

OBS_CHANGE = T.StructType([T.StructField("delivery", T.IntegerType()), T.StructField("changed_at", T.TimestampNTZType()),
                           *EXTRACTS["obs"].fields])


def latest_versions(changes: DataFrame) -> DataFrame:
    """The version of each delivered observation that counts, with the columns of obs.

    A maximum over (changed_at, delivery), so copies and late older versions fall away
    before the shuffle.
    """
    key = KEYS["obs"]
    values = [c for c in EXTRACTS["obs"].fieldNames() if c not in key]
    newest = changes.groupBy(*key).agg(F.max(F.struct("changed_at", "delivery", *values)).alias("v"))
    return newest.select(*[F.col(c if c in key else f"v.{c}").alias(c) for c in EXTRACTS["obs"].fieldNames()])


def apply_versions(obs: DataFrame, versions: DataFrame) -> DataFrame:
    """`obs` with the observations in `versions` replaced or added.

    The rows that no version replaces are only filtered, not aggregated.
    """
    key = list(KEYS["obs"])
    return obs.join(versions.select(*key), key, "left_anti").select(*versions.columns).unionByName(versions)


def site_fingerprints(t: Extracts) -> dict[str, str]:
    """A fingerprint of each site's rows in all extracts, whatever their order.

    It counts and sums row hashes, in one scan per extract that sends one partial
    sum per task and site.
    """
    parts = []
    for name in EXTRACTS:
        df = t.table(name)
        # The numbers between the columns tell a value from the same one in the next column.
        row = F.xxhash64(*[x for i, c in enumerate(df.columns) for x in (c, F.lit(i))])
        parts.append(df.groupBy("site").agg(
            F.count(F.lit(1)).alias("n"), F.sum(row.bitwiseAND(0xFFFFFF)).alias("low"),
            F.sum(F.shiftrightunsigned(row, 40)).alias("high")).withColumn("extract", F.lit(name)))
    found: dict[str, list[str]] = {}
    for r in reduce(DataFrame.unionByName, parts).filter("site is not null").orderBy("extract").collect():
        found.setdefault(r.site, []).append(f"{r.extract}:{r.n}:{r.low}:{r.high}")
    return {site: " ".join(parts) for site, parts in found.items()}
