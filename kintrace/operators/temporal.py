"""Latest-value and current-version operators.

Most "pick one row per key" operators here are grouped aggregates over a struct
whose leading fields are the ordering: Spark aggregates them partially on the map
side before the shuffle, so a key holding a large share of the rows (one busy
person, one busy site) costs one partial row per map task, never one huge task.
The two window-based ones (`one_per_key`, `rows_at_latest`) filter on a rank of
1, which Spark plans with a partial group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_time(df: DataFrame, keys: Sequence[str], *ts: str) -> DataFrame:
    """Grouped maximum of one or more timestamps."""
    return df.groupBy(*keys).agg(*[F.max(t).alias(t) for t in ts])


@dataclass(frozen=True)
class LatestSpec:
    """One latest-day fact to compute per key.

    Rows passing `where` are the fact's observations.  D is the last day with such
    a row.  The winner is the row of day D with the highest (`ts`, `tiebreak`)
    among rows passing `valid`; when day D has no valid row the key has no fact
    (an older valid row is never used).  `values` are taken from the winner, and
    `last_time` is the maximum `ts` of day D.
    """

    name: str
    where: Column
    values: tuple[str, ...]
    valid: Column | None = None
    ts: str = "obs_datetime"
    tiebreak: str = "obs_id"

    def aggregates(self) -> list[Column]:
        ok = F.coalesce(self.valid, F.lit(False)) if self.valid is not None else F.lit(True)
        winner = F.struct(
            F.to_date(self.ts).alias("day"), ok.alias("ok"), F.col(self.ts).alias("ts"),
            F.col(self.tiebreak).alias("tiebreak"), *[F.col(v).alias(v) for v in self.values])
        # The maximum timestamp overall lies on the last day, so it is day D's maximum.
        return [F.max(F.when(self.where, winner)).alias(f"{self.name}__w"),
                F.max(F.when(self.where, F.col(self.ts))).alias(f"{self.name}__last_time")]

    def present(self) -> Column:
        return F.col(f"{self.name}__w.ok") & F.col(f"{self.name}__w").isNotNull()

    def day(self) -> Column:
        return F.when(self.present(), F.col(f"{self.name}__w.day"))

    def last_time(self) -> Column:
        return F.when(self.present(), F.col(f"{self.name}__last_time"))

    def value(self, v: str) -> Column:
        return F.when(self.present(), F.col(f"{self.name}__w.{v}"))


def latest_facts(df: DataFrame, keys: Sequence[str], specs: Sequence[LatestSpec]) -> DataFrame:
    """Computes several latest-day facts in one grouped aggregate (one shuffle).

    The result has one row per key with any fact row; use each spec's `present`,
    `day`, `last_time` and `value` to read it.
    """
    aggs = [a for s in specs for a in s.aggregates()]
    return df.groupBy(*keys).agg(*aggs)


def latest_obs(df: DataFrame, keys: Sequence[str], values: Sequence[str], valid: Column | None = None,
               ts: str = "obs_datetime", tiebreak: str = "obs_id") -> DataFrame:
    """One latest-day fact per key: keys, last_day, last_time and the winner's values.

    Keys whose last day has no valid row are dropped.
    """
    spec = LatestSpec("f", F.lit(True), tuple(values), valid, ts, tiebreak)
    agg = latest_facts(df, keys, [spec])
    return (agg.filter(spec.present())
            .select(*keys, spec.day().alias("last_day"), spec.last_time().alias("last_time"),
                    *[spec.value(v).alias(v) for v in values]))


def current_row(df: DataFrame, keys: Sequence[str], id_col: str, values: Sequence[str]) -> DataFrame:
    """The row with the highest `id_col` per key (filter live rows first)."""
    w = F.max(F.struct(F.col(id_col).alias(id_col), *[F.col(v).alias(v) for v in values])).alias("_w")
    return df.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (id_col, *values)])


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row of each key under a total `order` (sort expressions).

    Spark plans the `row_number() == 1` filter with a partial group limit before
    the shuffle, so a large key is cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def rows_at_latest(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row at its key's maximum `ts`; ties are kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def rows_on_latest_day(df: DataFrame, keys: Sequence[str], ts: str, day_source: Column | None = None) -> DataFrame:
    """Every row on the calendar day of its key's latest timestamp.

    `day_source`, when given, marks the rows that may define the last day; all
    rows of that day are returned, marked or not.  Keys with no marked row vanish.
    The last day is a partial aggregate joined back on the key, so a large key
    is split by the adaptive skew-join handling rather than sorted in one task.
    """
    day = F.to_date(ts)
    mark = day if day_source is None else F.when(F.coalesce(day_source, F.lit(False)), day)
    last = df.groupBy(*keys).agg(F.max(mark).alias("_last_day")).filter(F.col("_last_day").isNotNull())
    return df.join(last, list(keys)).filter(day == F.col("_last_day")).drop("_last_day")


_FAR_FUTURE = dt.datetime(9999, 12, 31)


def descending(c: Column | str) -> Column:
    """A key that sorts ascending in the reverse order of a timestamp column.

    For use in min-structs: `F.min(F.struct(descending("ts"), ...))` picks the
    latest `ts`.  The key is the number of microseconds to a far date, which
    needs no time zone for NTZ values.  NULL stays NULL.  Negate numeric
    columns instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", c, F.lit(_FAR_FUTURE))


def nulls_last(c: Column | str) -> Column:
    """Leading flag that puts NULLs after values in a min-struct."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull()


def pick_on_last_day(df: DataFrame, keys: Sequence[str], ts: str, day_source: Column, candidate: Column,
                     order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Per key: D = the last day of a row marked by `day_source`; then, among rows of day D
    passing `candidate`, the first under `order` (ascending keys, see `descending`).

    Two grouped aggregates (per key and day, then per key), both partial on the
    map side, so no group is ever gathered whole in one task.  Keys whose day D
    has no candidate row vanish.  Returns keys, `day` and `values`.
    """
    day = F.to_date(ts)
    best = F.min(F.when(F.coalesce(candidate, F.lit(False)),
                        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                 *[F.col(v).alias(v) for v in values])))
    per_day = df.groupBy(*keys, day.alias("day")).agg(
        F.max(F.coalesce(day_source, F.lit(False))).alias("_marked"), best.alias("_best"))
    last = per_day.groupBy(*keys).agg(F.max(F.when(F.col("_marked"), F.struct("day", "_best"))).alias("_z"))
    return (last.filter(F.col("_z._best").isNotNull())
            .select(*keys, F.col("_z.day").alias("day"), *[F.col(f"_z._best.{v}").alias(v) for v in values]))


def distinct_list(df: DataFrame, keys: Sequence[str], label: str, out: str, sep: str = ",") -> DataFrame:
    """Distinct non-NULL labels per key, sorted in code-point order and joined by `sep`.

    NULL when a key has no label left.
    """
    labels = F.array_sort(F.collect_set(F.col(label)))
    return df.groupBy(*keys).agg(F.when(F.size(labels) > 0, F.array_join(labels, sep)).alias(out))


def join_if_later(base: DataFrame, later: DataFrame, keys: Sequence[str], base_day: str,
                  later_day: str) -> DataFrame:
    """Rows of `later` kept when the key has no `base` row or falls on a later day."""
    b = base.select(*keys, F.col(base_day).alias("_base_day"))
    return (later.join(b, list(keys), "left")
            .filter(F.col("_base_day").isNull() | (F.col(later_day) > F.col("_base_day")))
            .drop("_base_day"))


def events_by_key(events: DataFrame, keys: Sequence[str], label: str, day: str, out: str = "_events") -> DataFrame:
    """One row per key with the array of its distinct (label, latest day) events.

    Meant for event sets bounded per key (a handful of codes), so the array stays
    small however many rows the key has.
    """
    per_label = events.groupBy(*keys, label).agg(F.max(day).alias("day"))
    return per_label.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col(label).alias("label"), F.col("day"))).alias(out))


def labels_since(events: Column, lo: Column, sep: str = ",") -> Column:
    """Distinct labels of an `events_by_key` array whose day is on or after `lo`, sorted
    in code-point order and joined by `sep`; NULL when none (or `lo` is NULL)."""
    hits = F.array_sort(F.array_distinct(F.transform(F.filter(events, lambda e: e["day"] >= lo),
                                                     lambda e: e["label"])))
    return F.when(F.size(hits) > 0, F.array_join(hits, sep))


def events_between(ranges: DataFrame, events: DataFrame, keys: Sequence[str], lo: str, hi: str, day: str, width: int = 90) -> DataFrame:
    """Every row of `ranges` with every event of its key from day `lo` to day `hi`, both included.

    Both bounds may differ from row to row.  Days fall into bins of `width` days: a
    range goes to each bin it touches and an event to its own, so the two meet at
    most once, in an equi join on key and bin, and the exact days are checked there.
    A null bound or day matches nothing.
    """
    number = lambda c: F.floor(F.unix_date(c) / width)
    binned = ranges.filter(F.col(lo) <= F.col(hi)).withColumn("_bin", F.explode(F.sequence(number(lo), number(hi))))
    return (binned.join(events.withColumn("_bin", number(day)), [*keys, "_bin"])
            .filter(F.col(day).between(F.col(lo), F.col(hi))).drop("_bin"))


def latest_facts_by_date(df: DataFrame, keys: Sequence[str], specs: Sequence[LatestSpec], dates: Sequence[dt.date],
                         ts: str = "obs_datetime", out: str = "report_date") -> DataFrame:
    """`latest_facts` as of each of several dates, from one pass over `df`.

    Rows are reduced per key and interval between two dates; a running maximum then
    merges at most one row per interval.  A key has a row for each date from its
    first row on.
    """
    ends = sorted(dates)
    interval = sum((F.to_date(ts) > F.lit(d)).cast("int") for d in ends)
    parts = df.withColumn("_i", interval).filter(F.col("_i") < len(ends)).groupBy(*keys, "_i").agg(*[a for s in specs for a in s.aggregates()])
    order = Window.partitionBy(*keys).orderBy("_i")
    sofar = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    facts = [c for c in parts.columns if c not in keys and c != "_i"]
    until = F.coalesce(F.lead("_i").over(order), F.lit(len(ends))) - 1
    merged = parts.select(*keys, "_i", until.alias("_until"), *[F.max(c).over(sofar).alias(c) for c in facts])
    date = F.explode(F.slice(F.array(*[F.lit(d) for d in ends]), F.col("_i") + 1, F.col("_until") - F.col("_i") + 1))
    return merged.select(*keys, date.alias(out), *facts)
