"""Load checks and monitoring summaries over the extracts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.functions import in_days, live

from kintrace.config import CODES, Codes
from kintrace.schemas import EXTRACTS, KEYS, MAY_REPEAT
from kintrace.session import spread
from kintrace.sources.extracts import Extracts, drop_copies

MICROS_PER_DAY = 86_400_000_000


def _month(ts: str) -> F.Column:
    return F.date_format(F.col(ts), "yyyyMM")


def _lag_micros() -> F.Column:
    # Both columns are wall-clock NTZ timestamps; the difference needs no time zone.
    return F.timestamp_diff("MICROSECOND", F.col("obs_datetime"), F.col("date_created"))


def last_visit_per_patient(t: Extracts) -> DataFrame:
    """Latest live visit and number of live visits per patient.

    Copies are dropped on the row key first (evenly spread), so the count is a
    partial aggregate even for a patient with a large share of the visits.
    """
    visits = (t.encounter.filter(live())
              .select("site", "encounter_id", "patient_id", "encounter_datetime")
              .dropDuplicates(["site", "encounter_id"]))
    return (visits.groupBy("site", "patient_id")
            .agg(F.max("encounter_datetime").alias("last_visit"), F.count(F.lit(1)).alias("n_visits")))


def testing_cascade_by_month(t: Extracts, year: int = 2024, codes: Codes = CODES) -> DataFrame:
    """Distinct persons offered, accepting, tested and positive per site and month."""
    c, v = F.col("concept_id"), F.col("value_coded")
    tested = c.isin(*codes.hiv_result) & v.isin(*codes.valid_results)
    obs = (t.obs.filter(live() & in_days("obs_datetime", dt.date(year, 1, 1), dt.date(year, 12, 31))
                        & c.isin(codes.test_offered, codes.test_accepted, *codes.hiv_result))
           .select("site", _month("obs_datetime").alias("month"), "person_id",
                   ((c == codes.test_offered) & (v == codes.yes)).alias("o"),
                   ((c == codes.test_accepted) & (v == codes.yes)).alias("a"),
                   tested.alias("t"), (tested & (v == codes.positive)).alias("p")))
    # Flags per (site, month, person) first; the per-month counts then need no distinct.
    per_person = obs.groupBy("site", "month", "person_id").agg(
        *[F.max(F.coalesce(F.col(x), F.lit(False))).alias(x) for x in "oatp"])
    out = per_person.groupBy("site", "month").agg(
        *[F.count(F.when(F.col(x), 1)).alias(n) for x, n in zip("oatp", ("offered", "accepted", "tested", "positive"))])
    return out.filter((F.col("offered") + F.col("accepted") + F.col("tested") + F.col("positive")) > 0)


def obs_entry_lag(t: Extracts, late_days: int = 30) -> DataFrame:
    obs = (t.obs.filter(live()).select("site", "obs_id", "obs_datetime", "date_created")
           .dropDuplicates(["site", "obs_id"]))
    lag = _lag_micros()
    return (obs.groupBy("site", _month("obs_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.count(F.when(lag > late_days * MICROS_PER_DAY, 1)).alias("n_late"),
                 F.floor(F.max(lag) / MICROS_PER_DAY).cast("bigint").alias("max_lag_days")))


def obs_monthly_volume(t: Extracts) -> DataFrame:
    obs = (t.obs.select("site", "obs_id", "concept_id", "obs_datetime", "person_id", "voided")
           .dropDuplicates(["site", "obs_id"]))
    is_live = live()
    return (obs.groupBy("site", "concept_id", _month("obs_datetime").alias("month"))
            .agg(F.count(F.when(is_live, 1)).alias("n_live"), F.count(F.when(F.col("voided") == 1, 1)).alias("n_voided"),
                 F.count_distinct(F.when(is_live, F.col("person_id"))).alias("n_persons"))
            .filter((F.col("n_live") + F.col("n_voided")) > 0))


def index_cases_by_origin(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("site", _month("data_aceita").alias("month"), "local_teste", "indexOrigemCi")
            .agg(F.count(F.lit(1)).alias("n_index")))


def approx_tested_persons_by_month(t: Extracts, years: tuple[int, ...] = (2023, 2024), rsd: float = 0.01,
                                   codes: Codes = CODES) -> DataFrame:
    """HyperLogLog++ estimate of distinct tested persons per site and month."""
    obs = t.obs.filter(live() & F.col("concept_id").isin(*codes.hiv_result)
                       & in_days("obs_datetime", dt.date(min(years), 1, 1), dt.date(max(years), 12, 31))
                       & F.year("obs_datetime").isin(*years))
    return (obs.groupBy("site", _month("obs_datetime").alias("month"))
            .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("est_persons")))


def approx_entry_lag_quantiles(t: Extracts, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches of entry delay in hours per site."""
    obs = (t.obs.filter(live()).select("site", "obs_id", "obs_datetime", "date_created")
           .dropDuplicates(["site", "obs_id"]))
    hours = _lag_micros() / F.lit(3.6e9)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (obs.groupBy("site").agg(q.alias("q"), F.count(F.lit(1)).alias("n_obs"))
            .select("site", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"), "n_obs"))


# (table, column, target table, target column) of every checked reference.
REFERENCES = (
    ("obs", "person_id", "person", "person_id"),
    ("person_name", "person_id", "person", "person_id"),
    ("person_address", "person_id", "person", "person_id"),
    ("person_attribute", "person_id", "person", "person_id"),
    ("relationship", "person_a", "person", "person_id"),
    ("relationship", "person_b", "person", "person_id"),
    ("users", "person_id", "person", "person_id"),
    ("obs", "encounter_id", "encounter", "encounter_id"),
    ("obs", "obs_group_id", "obs", "obs_id"),
    ("encounter", "patient_id", "patient", "patient_id"),
    ("cohort_member", "patient_id", "patient", "patient_id"),
    ("patient_identifier", "patient_id", "patient", "patient_id"),
)


def referential_check(t: Extracts) -> DataFrame:
    """Per (table, column, site): distinct rows with a reference, and those pointing at no row.

    Each table is read once and gives one row per reference, so all columns share
    one count and one join.  References are counted per value before they meet the
    target ids, so a value referenced by a large share of the rows (one busy
    person) is one row in the join; rows without a reference keep their site in
    the result.  Records and target ids are spread over tasks by their number, and
    references and targets go by number instead of name, so a task's memory stays
    the same on larger extracts.
    """
    targets = list(dict.fromkeys(r[2:] for r in REFERENCES))
    refs = []
    for table in dict.fromkeys(r[0] for r in REFERENCES):
        own = [(i, r[1], targets.index(r[2:])) for i, r in enumerate(REFERENCES) if r[0] == table]
        rows = t.table(table).select(*dict.fromkeys([*KEYS[table], *[c for _, c, _ in own]]))
        if table in MAY_REPEAT:
            rows = drop_copies(spread(rows, *KEYS[table]), table)
        each = [F.struct(F.lit(i).alias("_i"), F.lit(target).alias("_target"), F.col(c).cast("bigint").alias("_ref")) for i, c, target in own]
        refs.append(rows.select("site", F.inline(F.array(*each))))
    per_value = reduce(DataFrame.unionByName, refs).groupBy("_i", "site", "_target", "_ref").agg(F.count("_ref").alias("_n"))
    ids = [t.table(name).select(F.lit(i).alias("_target"), "site", F.col(col).alias("_ref")) for i, (name, col) in enumerate(targets)]
    key = ["_target", "site", "_ref"]
    known = spread(reduce(DataFrame.unionByName, ids), *key).distinct().withColumn("_hit", F.lit(True))
    found = (per_value.join(known, key, "left").groupBy("_i", "site")
             .agg(F.sum("_n").alias("n_checked"), F.sum(F.when(F.col("_hit").isNull(), F.col("_n")).otherwise(0)).alias("n_dangling")))
    name = F.array(*[F.struct(F.lit(r[0]).alias("table"), F.lit(r[1]).alias("column")) for r in REFERENCES])[F.col("_i")]
    return found.select(name["table"].alias("table_name"), name["column"].alias("column_name"), "site", "n_checked", "n_dangling")


def extract_row_counts(t: Extracts) -> DataFrame:
    """Rows read, distinct rows and distinct live rows per extract and site.

    Rows equal in a table's key are copies of one record, so copies are found by
    grouping on the key (one shuffle of the key columns only); `site_meta` has no
    key and is compared whole.
    """
    parts = []
    for table in EXTRACTS:
        df = t.table(table)
        key = list(KEYS[table] or df.columns)
        is_live = live() if "voided" in df.columns else F.lit(True)
        per_row = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"), F.max(is_live).alias("_live"))
        agg = per_row.groupBy("site").agg(F.sum("_copies").cast("bigint").alias("rows_read"),
                                          F.count(F.lit(1)).alias("rows_distinct"),
                                          F.count(F.when(F.col("_live"), 1)).alias("rows_live"))
        parts.append(agg.select(F.lit(table).alias("table_name"), "site", "rows_read", "rows_distinct",
                                "rows_live"))
    return reduce(DataFrame.unionByName, parts)
