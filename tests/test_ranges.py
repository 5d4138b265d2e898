"""Ranges of days and of ids, against plain loops over made-up rows."""

import datetime as dt
import random

from conftest import data_dir

from kintrace import jobs
from kintrace.operators.temporal import events_between
from kintrace.sources.ranges import id_ranges, predicates


def test_events_meet_ranges_with_bounds_of_their_own(spark):
    rnd = random.Random(3)
    day = lambda: rnd.choice([None, *[dt.date(1969, 11, 1) + dt.timedelta(rnd.randrange(400)) for _ in range(12)]])
    ranges = [(i, rnd.randrange(5), day(), day()) for i in range(120)]
    events = [(i, rnd.choice([None, *range(5)]), day()) for i in range(150)]
    r = spark.createDataFrame(ranges, "r long, k long, lo date, hi date")
    e = spark.createDataFrame(events, "e long, k long, day date")
    want = {(i, j) for i, k, lo, hi in ranges for j, q, d in events if k == q and lo and hi and d and lo <= d <= hi}
    for width in (1, 7, 90, 1000):
        df = events_between(r, e, ["k"], "lo", "hi", "day", width)
        got = [(x.r, x.e) for x in df.collect()]
        assert len(got) == len(want) and set(got) == want
    assert "NestedLoop" not in df._jdf.queryExecution().executedPlan().toString()


def test_id_ranges_are_even_and_cover_every_row(spark):
    rnd = random.Random(4)
    ids = [("a", x) for x in (*range(1, 900), *range(10**12, 10**12 + 3000, 7), 5 * 10**15, *rnd.sample(range(10**6), 800))]
    ids += [("b", 4), ("b", 4), ("b", 4), *[("a", 5)] * 300]
    df = spark.createDataFrame([(x, s) for s, x in ids], "obs_id long, site string")
    ranges = id_ranges(df, "obs", largest=200, span=16)
    got = ranges.orderBy("site", "range_no").collect()
    for site in "ab":
        own, n = [r for r in got if r.site == site], len({x for s, x in ids if s == site})
        assert [r.range_no for r in own] == [*range(1, len(own) + 1)] and len(own) <= n / 100 + 1
        assert all(a.last_id < b.first_id for a, b in zip(own, own[1:]))
        for r in own:
            rows = [x for s, x in ids if s == site and r.first_id <= x <= r.last_id]
            assert {r.first_id, r.last_id} <= {*rows} and len({*rows}) <= 200 and len(rows) == r.n_rows
        assert sum(r.n_rows for r in own) == sum(s == site for s, _ in ids)
        # Reading by the conditions gives every row once, also such as came later.
        late = df.unionByName(spark.createDataFrame([(-5, site), (10**17, site), (None, site)], df.schema)).filter(df.site == site)
        parts = [late.filter(p).count() for p in predicates(ranges, "obs", site)]
        assert sum(parts) == late.count() and len(parts) == len(own)


def test_ranges_of_all_tables_hold_their_rows(spark):
    root = str(data_dir() / "odd")
    sums = {r[0]: r[1] for r in jobs.source_read_ranges(spark, root).groupBy("table_name").sum("n_rows").collect()}
    assert len(sums) == 11 and sums["obs"] == spark.read.parquet(f"{root}/obs.parquet").count()
