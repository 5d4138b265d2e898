"""Writers, loads and streams: empty guards, reloads, restarts and replays."""

import datetime as dt
import tempfile
from pathlib import Path

import pyspark.sql.functions as F
import pytest
from builders import D, extracts, frame, obs
from conftest import data_dir

from kintrace import jobs
from kintrace.plans import line_list as ll
from kintrace.schemas import EXTRACTS, INDEX_CASE
from kintrace.sources.ingest import check_files, ingest, read_loaded
from kintrace.sources.sinks import read_published, refresh, replace_table, with_row_id
from kintrace.streaming import obs_stream as st


def scratch():
    return tempfile.mkdtemp(prefix="kintrace-test-", dir="/tmp")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_replace_table_keeps_old_table_when_empty(spark):
    target = f"{scratch()}/out"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert replace_table(first, path=target)
    assert not replace_table(first.filter("id > 5"), path=target)
    assert rows(read_published(spark, target), "id", "v") == [(1, "a"), (2, "b")]
    assert replace_table(first.filter("id = 2"), path=target)
    assert rows(read_published(spark, target), "id") == [(2,)]


def test_row_ids_are_dense_ordered_and_repeatable(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).cast("string").alias("s"), (F.col("id") * 7).alias("k"))
    a = rows(with_row_id(df, ["s", "k"]), "s", "k", "id")
    b = rows(with_row_id(df.repartition(7), ["s", "k"]), "s", "k", "id")
    assert a == b
    assert sorted(r[2] for r in a) == list(range(1, 501))
    assert [r[2] for r in sorted(a)] == list(range(1, 501))


def _obs_file(spark, folder, name, obs_rows):
    frame(spark, "obs", obs_rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _some_obs(start_id, n, site="s1"):
    return [obs(i, i % 5, 23779, D(2024, 1, 1 + i % 20, 8), 703 if i % 2 else 664, site=site) for i in
            range(start_id, start_id + n)]


def test_ingest_rejects_other_schemas_and_reload_is_idempotent(spark):
    base = scratch()
    _obs_file(spark, base, "a", _some_obs(1, 10) + _some_obs(1, 3))
    spark.createDataFrame([(1, "x")], "obs_id bigint, site string").write.parquet(f"{base}/bad")
    accepted, rejected = check_files(spark, [f"{base}/a", f"{base}/bad"], "obs")
    assert accepted == [f"{base}/a"] and list(rejected) == [f"{base}/bad"]
    target = f"{base}/table"
    ingest(spark, [f"{base}/a", f"{base}/bad"], "obs", target)
    ingest(spark, [f"{base}/a"], "obs", target)
    got = read_loaded(spark, target, "obs")
    # Only folders of finished loads are read.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "load_id" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert got.columns == EXTRACTS["obs"].fieldNames()
    assert got.count() == 10 and got.select("site", "obs_id").distinct().count() == 10


def test_split_repeated_and_partly_rejected_loads_lose_nothing(spark):
    base = scratch()
    _obs_file(spark, base, "a", _some_obs(1, 10) + _some_obs(1, 10, site="s2"))
    _obs_file(spark, base, "b", _some_obs(8, 10))
    spark.createDataFrame([(1, "s1")], "obs_id bigint, site string").write.parquet(f"{base}/bad")
    for order in (("a", "b"), ("b", "a", "b"), ("a", "b", "bad", "a")):
        target = f"{base}/{'-'.join(order)}"
        for name in order:
            ingest(spark, [f"{base}/{name}"], "obs", target)
        got = [tuple(r) for r in read_loaded(spark, target, "obs").select("site", "obs_id").collect()]
        assert sorted(got) == [("s1", i) for i in range(1, 18)] + [("s2", i) for i in range(1, 11)]


def test_streams_read_single_files_and_folders_alike(spark):
    rows = _some_obs(1, 30) + [obs(100 + i, i, 1912, D(2024, 2, 1 + i), value_text="w1") for i in range(5)]
    found = []
    for parts in (0, 3):
        root = scratch()
        df = frame(spark, "obs", rows)
        if parts:
            df.repartition(parts).write.parquet(f"{root}/obs.parquet")
        else:
            df.coalesce(1).write.parquet(f"{root}/part")
            next(Path(f"{root}/part").glob("*.parquet")).rename(f"{root}/obs.parquet")
        found.append([sorted(map(tuple, f(spark, root).collect()), key=repr) for f in (
            jobs.obs_stream_ingest, jobs.obs_stream_latest_test, jobs.allocation_stream_counts)])
    assert found[0] == found[1] and all(found[0])


def test_streams_without_matching_rows_are_empty(spark):
    root = scratch()
    frame(spark, "obs", [obs(1, 1, 5089, D(2024, 1, 1), 1)]).write.parquet(f"{root}/obs.parquet")
    assert jobs.obs_stream_latest_test(spark, root).count() == 0
    assert jobs.allocation_stream_counts(spark, root).count() == 0


def test_stream_ingest_dedups_across_batches_and_restarts(spark):
    base = scratch()
    src, out, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    Path(src).mkdir()
    _obs_file(spark, src, "b1", _some_obs(1, 20))
    st.start_obs_ingest(st.obs_stream(spark, src, recursive=True), out, ck).awaitTermination()
    # A later file repeats rows and brings late ones; a restart resumes from the checkpoint.
    _obs_file(spark, src, "b2", _some_obs(15, 10) + [obs(99, 1, 23779, D(2023, 1, 1, 8), 703)])
    st.start_obs_ingest(st.obs_stream(spark, src, recursive=True), out, ck).awaitTermination()
    st.start_obs_ingest(st.obs_stream(spark, src, recursive=True), out, ck).awaitTermination()
    got = st.read_ingested(spark, out)
    assert got.count() == 25
    assert rows(got.filter("obs_id = 99"), "obs_datetime") == [(D(2023, 1, 1, 8),)]


def test_stream_latest_test_follows_late_rows(spark):
    base = scratch()
    src, log, ck = f"{base}/in", f"{base}/log", f"{base}/ck"
    Path(src).mkdir()
    _obs_file(spark, src, "b1", [obs(1, 7, 23779, D(2024, 3, 1, 8), 664)])
    st.start_latest_test(st.obs_stream(spark, src, recursive=True), log, ck).awaitTermination()
    assert rows(st.latest_test_view(spark, log), "person_id", "result") == [(7, 664)]
    # A late entry for a later day changes the result; one for an earlier day does not.
    _obs_file(spark, src, "b2", [obs(2, 7, 23779, D(2024, 5, 1, 8), 703), obs(3, 7, 23779, D(2024, 2, 1, 8), 1067)])
    st.start_latest_test(st.obs_stream(spark, src, recursive=True), log, ck).awaitTermination()
    assert rows(st.latest_test_view(spark, log), "person_id", "result", "result_day") == [
        (7, 703, dt.date(2024, 5, 1))]
    # An invalid answer on a still later day leaves the person without a result.
    _obs_file(spark, src, "b3", [obs(4, 7, 23780, D(2024, 6, 1, 8), 9999), obs(1, 7, 23779, D(2024, 3, 1, 8), 664)])
    st.start_latest_test(st.obs_stream(spark, src, recursive=True), log, ck).awaitTermination()
    assert st.latest_test_view(spark, log).count() == 0


def test_allocation_counts_do_not_double_count(spark):
    base = scratch()
    src, log, ck = f"{base}/in", f"{base}/log", f"{base}/ck"
    Path(src).mkdir()
    a = [obs(i, 1, 1912, D(2024, 1, 20 + i, 8), value_text="w") for i in range(3)]
    _obs_file(spark, src, "b1", a)
    st.start_allocation_counts(st.obs_stream(spark, src, recursive=True), log, ck).awaitTermination()
    _obs_file(spark, src, "b2", a + [obs(9, 1, 1912, D(2024, 1, 25, 8), value_text="w")])
    st.start_allocation_counts(st.obs_stream(spark, src, recursive=True), log, ck).awaitTermination()
    assert rows(st.allocation_counts_view(spark, log), "periodo_alocacao", "n_allocations") == [
        ("202401", 1), ("202402", 3)]


def test_refresh_merges_changes_and_keeps_ids(spark):
    root = str(data_dir() / "sf0.001")
    target = f"{scratch()}/index_case"
    t = jobs._t(spark, root)
    report = ll.report_rows(t, ll.site_contact_line_list(t))
    report = report.select(*[c for c in INDEX_CASE.fieldNames() if c not in ("id", "sync_date")]).cache()
    keys = ["us", "conviventePersonId"]
    first, _ = refresh(report, target, keys, "us", ["conviventePersonId"], now=dt.datetime(2025, 1, 1))
    n = first.count()
    assert n == report.count() and first.select("id").distinct().count() == n
    # Second run: one row changes, one disappears, one is new.
    victim, gone = [r["conviventePersonId"] for r in report.orderBy(*keys).limit(2).collect()]
    changed = (report.filter(F.col("conviventePersonId") != gone)
               .withColumn("telefone", F.when(F.col("conviventePersonId") == victim, F.lit("000"))
                           .otherwise(F.col("telefone"))))
    extra = report.limit(1).withColumn("conviventePersonId", F.lit(10**12))
    second, changes = refresh(changed.unionByName(extra), target, keys, "us", ["conviventePersonId"],
                              now=dt.datetime(2025, 2, 1))
    assert second.count() == n
    assert second.select("id").distinct().count() == n
    before = {(r["us"], r["conviventePersonId"]): r for r in first.collect()}
    after = {(r["us"], r["conviventePersonId"]): r for r in second.collect()}
    for k, r in after.items():
        if k[1] == 10**12:
            assert r["sync_date"] == dt.datetime(2025, 2, 1) and r["id"] > max(x["id"] for x in before.values())
        elif k[1] == victim:
            assert r["id"] == before[k]["id"] and r["sync_date"] == dt.datetime(2025, 2, 1)
        else:
            assert r["id"] == before[k]["id"] and r["sync_date"] == before[k]["sync_date"]
    totals = changes.agg(*[F.sum(c).alias(c) for c in ("insert", "update", "delete")]).first()
    assert (totals["insert"], totals["update"], totals["delete"]) == (1, 1, 1)
    assert read_published(spark, target).count() == n


def test_report_has_forty_columns_in_order(spark):
    df = jobs.index_case_report(spark, str(data_dir() / "sf0.001"))
    assert df.columns == INDEX_CASE.fieldNames()
    assert df.filter(F.col("id").isNull() | F.col("sync_date").isNull()).count() == 0


def _site_folders(spark, base, root, sites):
    """Per-site extract folders cut from the all-sites tables (no site column)."""
    out = {}
    for site in sites:
        folder = f"{base}/{site}"
        for table in EXTRACTS:
            (spark.read.parquet(f"{root}/{table}.parquet").filter(F.col("site") == site).drop("site")
             .write.parquet(f"{folder}/{table}.parquet"))
        out[site] = folder
    return out


def test_publish_skips_unreadable_sites_and_keeps_table_when_empty(spark):
    root = str(data_dir() / "sf0.001")
    base = scratch()
    sites = [r["site"] for r in spark.read.parquet(f"{root}/site_meta.parquet").select("site").distinct()
             .orderBy("site").limit(3).collect()]
    folders = _site_folders(spark, base, root, sites)
    # Deliberately malformed extract for the third site: obs with a column of the wrong type.
    bad = folders[sites[2]] + "_bad"
    for table in EXTRACTS:
        src = spark.read.parquet(f"{folders[sites[2]]}/{table}.parquet")
        if table == "obs":
            src = src.withColumn("concept_id", F.col("concept_id").cast("string"))
        src.write.parquet(f"{bad}/{table}.parquet")
    folders[sites[2]] = bad
    target = f"{base}/index_case"
    status, written = jobs.publish_index_case(spark, folders, target=target)
    st_rows = {r["site"]: (r["status"], r["reason"]) for r in status.collect()}
    assert st_rows[sites[2]] == ("failed", "wrong columns")
    published = read_published(spark, target)
    assert set(r["us"] for r in published.select("us").distinct().collect()) <= set(sites[:2])
    assert written == (published.count() > 0)
    before = published.count()
    # A run in which no site yields rows (here: its extract folder is missing) keeps the table.
    status2, written2 = jobs.publish_index_case(spark, {sites[0]: f"{base}/missing"}, target=target)
    assert not written2
    assert [r["reason"] for r in status2.collect()] == ["missing table"]
    assert read_published(spark, target).count() == before


def test_refresh_stopped_before_commit_leaves_previous_version(spark, monkeypatch):
    import kintrace.sources.sinks as sinks

    target = f"{scratch()}/t"
    keys = ["us", "conviventePersonId"]
    base = spark.createDataFrame([("s1", i, f"v{i}") for i in range(5)], "us string, conviventePersonId bigint, v string")
    first, _ = refresh(base, target, keys, "us", ["conviventePersonId"])
    ids = {r["conviventePersonId"]: r["id"] for r in first.collect()}

    real = sinks.log_run

    def stop(*_):
        raise RuntimeError("stopped before the run is logged")

    monkeypatch.setattr(sinks, "log_run", stop)
    changed = base.withColumn("v", F.lit("x"))
    try:
        refresh(changed, target, keys, "us", ["conviventePersonId"])
    except RuntimeError:
        pass
    assert rows(read_published(spark, target), "conviventePersonId", "v") == [(i, f"v{i}") for i in range(5)]
    monkeypatch.setattr(sinks, "log_run", real)
    again, _ = refresh(changed, target, keys, "us", ["conviventePersonId"])
    got = again.collect()
    assert sorted((r["conviventePersonId"], r["v"]) for r in got) == [(i, "x") for i in range(5)]
    assert {r["conviventePersonId"]: r["id"] for r in got} == ids
    # The stopped run left no record; the rerun has one of its own.
    assert rows(sinks.runs(spark, target), "run", "insert", "update") == [(1, 5, 0), (2, 0, 5)]


def test_refresh_rewrites_only_sites_that_changed(spark):
    from kintrace.sources.sinks import current_loads

    source, root, target = data_dir() / "sf0.001", scratch(), f"{scratch()}/index_case"
    for table in EXTRACTS:
        Path(f"{root}/{table}.parquet").symlink_to(source / f"{table}.parquet")
    before = {tuple(r) for r in jobs.index_case_incremental_refresh(spark, root, target).collect()}
    first = current_loads(spark, target)
    # Nothing changed: every folder stays.
    jobs.index_case_incremental_refresh(spark, root, target)
    assert current_loads(spark, target) == first
    # One listed contact gets another name.
    us, person = sorted((r[36], r[6]) for r in before)[0]
    names = spark.read.parquet(str(source / "person_name.parquet"))
    given = F.when((F.col("site") == us) & (F.col("person_id") == person), "Invented").otherwise(F.col("given_name"))
    Path(f"{root}/person_name.parquet").unlink()
    names.withColumn("given_name", given).write.parquet(f"{root}/person_name.parquet")
    after = {tuple(r) for r in jobs.index_case_incremental_refresh(spark, root, target).collect()}
    assert {(r[36], r[6]) for r in after - before} == {(us, person)} and len(after) == len(before)
    last = current_loads(spark, target)
    assert {s for s in first if last[s] != first[s]} == {f"={us}"}


def test_site_partitioned_layout_gives_the_same_report(spark):
    from kintrace.sources.extracts import Extracts

    root = str(data_dir() / "sf0.001")
    base = scratch()
    for table in EXTRACTS:
        spark.read.parquet(f"{root}/{table}.parquet").write.partitionBy("site").parquet(f"{base}/{table}")
    parted = Extracts(spark, base, layout="{root}/{table}", partitioned=True)
    flat = Extracts(spark, root)
    assert parted.obs.columns == EXTRACTS["obs"].fieldNames()
    a = ll.site_contact_line_list(parted)
    b = ll.site_contact_line_list(flat)
    from conftest import rows_of_spark
    assert rows_of_spark(a) == rows_of_spark(b)
    # A filter on site prunes partition folders.
    plan = parted.obs.filter(F.col("site") == "cs_aurora")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(site" in plan


def test_latest_version_counts_in_any_order(spark):
    from kintrace.sources.changes import OBS_CHANGE
    old = [obs(1, 7, 23779, D(2024, 3, 1), 664), obs(2, 7, 5089, D(2024, 3, 1))]
    new = [(1, D(2024, 4, 2), {**old[0], "value_coded": None}), (3, D(2024, 4, 1), {**old[0], "value_coded": 703}),  # late, older
           (2, D(2024, 4, 1), obs(3, 8, 5089, D(2023, 1, 1))), (2, D(2024, 4, 1), obs(3, 8, 5089, D(2023, 1, 1)))]
    rows_ = [tuple({**r, "delivery": n, "changed_at": at}.get(f) for f in OBS_CHANGE.fieldNames()) for n, at, r in new]
    found = []
    for order in (rows_, rows_[::-1] + rows_):
        root = scratch()
        frame(spark, "obs", old).write.parquet(f"{root}/obs.parquet")
        spark.createDataFrame(order, OBS_CHANGE).repartition(3).write.parquet(f"{root}/obs_change.parquet")
        for _ in range(2):  # the second call goes on from the first one's checkpoint
            found.append(rows(jobs.obs_stream_changes(spark, root, f"{root}/out").fillna(0), "obs_id", "person_id", "value_coded"))
    assert found == [[(1, 7, 0), (2, 7, 0), (3, 8, 0)]] * 4


def test_report_runs_on_a_dictionary_from_source_tables(spark):
    from kintrace.sources.site_meta import default_location, index_form_types, relationship_labels, site_dictionary, site_district
    meta = site_dictionary(
        spark.createDataFrame([("s1", 4, "Centro A"), ("s1", 5, "Centro B")], "site string, location_id long, name string"),
        spark.createDataFrame([("s1", "default_location", "centro b ")], "site string, property string, property_value string"),
        spark.createDataFrame([("s1", 35, "Form", "4f215536-f90d-4e0c-81e1-074047eecd68")], "site string, encounter_type_id long, name string, uuid string"),
        spark.createDataFrame([("s1", 3, "Pai", None)], "site string, relationship_type_id long, a_is_to_b string, b_is_to_a string"),
        spark.createDataFrame([("s1", "D1"), ("s1", "D1")], "us_names string, orgunit_parent string"))
    assert meta.schema.simpleString() == EXTRACTS["site_meta"].simpleString() and meta.count() == 6
    assert meta.filter("kind = 'relationship_type'").first()["name"] == "Pai/"
    small = [tuple(f(meta).first()) for f in (default_location, site_district, index_form_types, relationship_labels)]
    assert small == [("s1", 5), ("s1", "D1"), ("s1", 35), ("s1", 3, "Pai", None)]
