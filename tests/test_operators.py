"""Generic operators on small frames."""

import datetime as dt
import tempfile
from pathlib import Path

import pyspark.sql.functions as F

from kintrace.operators.graph import connected_components, two_step_reach
from kintrace.operators.relations import join_per_key, leaf_rows, members_between, pivot_rows, union_distinct, union_fill
from kintrace.operators.temporal import (current_row, distinct_list, join_if_later, one_per_key, rows_at_latest,
                                         rows_on_latest_day)
from kintrace.sources.site_meta import read_org_units

D = dt.datetime


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_unions(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k int")
    assert rows(union_distinct(a, b), "k", "v") == [(1, "x"), (2, "y")]
    c = spark.createDataFrame([(3,)], "k int")
    assert rows(union_fill(a, c), "k", "v") == [(1, "x"), (1, "x"), (3, None)]


def test_distinct_list_sorts_by_code_point_and_is_null_when_empty(spark):
    df = spark.createDataFrame([(1, "Viajou"), (1, "Óbito"), (1, "Viajou"), (2, None)], "k int, l string")
    assert rows(distinct_list(df, ["k"], "l", "out"), "k", "out") == [(1, "Viajou,Óbito"), (2, None)]


def test_join_if_later(spark):
    base = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 5))], "k int, d date")
    later = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 6)), (3, dt.date(2024, 1, 1))],
                                  "k int, e date")
    assert rows(join_if_later(base, later, ["k"], "d", "e"), "k") == [(2,), (3,)]


def test_members_and_leaves(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    members = spark.createDataFrame([(2,), (2,), (9,)], "k int")
    assert rows(members_between(df, members, ["k"]), "k") == [(2,)]
    obs = spark.createDataFrame([("s", 1, None), ("s", 2, 1), ("s", 3, None), ("t", 4, 3)],
                                "site string, obs_id int, parent int")
    assert rows(leaf_rows(obs, obs, ["site"], "obs_id", "parent"), "obs_id") == [(2,), (3,), (4,)]


def test_latest_rows_and_days(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1, 8)), (1, D(2024, 1, 2, 8)), (1, D(2024, 1, 2, 8)),
                                (1, D(2024, 1, 2, 9)), (2, D(2024, 1, 3, 1))], "k int, ts timestamp_ntz")
    assert rows(rows_at_latest(df, ["k"], "ts"), "k", "ts") == [(1, D(2024, 1, 2, 9)), (2, D(2024, 1, 3, 1))]
    assert len(rows_on_latest_day(df, ["k"], "ts").collect()) == 4
    marked = df.withColumn("m", F.col("ts") < F.lit(D(2024, 1, 2)))
    assert rows(rows_on_latest_day(marked, ["k"], "ts", F.col("m")), "k", "ts") == [(1, D(2024, 1, 1, 8))]


def test_current_row_and_one_per_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 12, "b"), (2, 3, None)], "k int, id int, v string")
    assert rows(current_row(df, ["k"], "id", ["v"]), "k", "id", "v") == [(1, 12, "b"), (2, 3, None)]
    first = one_per_key(df, ["k"], [F.col("v").asc_nulls_last(), F.col("id").desc()])
    assert rows(first, "k", "id") == [(1, 10), (2, 3)]


def test_pivot_rows_keeps_rows_without_facts(spark):
    base = spark.createDataFrame([(1,), (2,)], "e int")
    facts = spark.createDataFrame([(1, 5, 100), (1, 6, 200)], "e int, c int, v int")
    out = pivot_rows(base, facts, ["e"], {"five": F.max(F.when(F.col("c") == 5, F.col("v"))),
                                          "six": F.max(F.when(F.col("c") == 6, F.col("v")))})
    assert rows(out, "e", "five", "six") == [(1, 100, 200), (2, None, None)]


def test_components_of_a_chain_and_a_self_link(spark):
    edges = spark.createDataFrame([("s", i, i + 1) for i in range(1, 40)] + [("s", 100, 100), ("t", 1, 2)],
                                  "site string, person_a bigint, person_b bigint")
    out = connected_components(edges)
    labels = {(r["site"], r["node"]): r["label"] for r in out.collect()}
    assert all(labels[("s", i)] == 1 for i in range(1, 41))
    assert labels[("s", 100)] == 100 and labels[("t", 2)] == 1


def test_two_step_reach(spark):
    starts = spark.createDataFrame([("s", 1)], "site string, p bigint")
    edges = spark.createDataFrame([("s", 1, 2), ("s", 3, 2), ("s", 2, 1)], "site string, person_a bigint, person_b bigint")
    assert rows(two_step_reach(starts, edges, ["site"], "p"), "start", "via", "reached") == [(1, 2, 1), (1, 2, 3)]


def test_org_units_from_csv(spark):
    path = Path(tempfile.mkdtemp(prefix="kintrace-test-", dir="/tmp")) / "units.csv"
    path.write_text("us_names,orgunit_parent\ncs_a,D1\ncs_b,D2\ncs_b,D3\ncs_c,D4\ncs_c,D4\n", encoding="utf-8")
    assert rows(read_org_units(spark, str(path), "csv"), "site", "distrito") == [("cs_a", "D1"), ("cs_c", "D4")]


def test_heavy_keys_stay_spread_when_joined(spark):
    # Key 0 holds half of all rows.
    df = spark.range(0, 20_000, 1, 10).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500).alias("k"), "id")
    sizes = df.groupBy("k").agg(F.count(F.lit(1)).alias("size"), F.count(F.lit(1)).alias("n"))
    got = join_per_key(df, sizes, ["k"], "n", heavy=1000)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.join(sizes.drop("n"), "k").collect()))
    per_task = [r["count"] for r in got.filter("k = 0").groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) == 10 and max(per_task) == 1000
