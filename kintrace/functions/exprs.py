"""Scalar Column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def decode(c: ColumnOrName, mapping: Mapping[int, str]) -> Column:
    """Code to label, NULL for any other code or a NULL code (a simple CASE)."""
    c = _col(c)
    items = list(mapping.items())
    expr = F.when(c == items[0][0], F.lit(items[0][1]))
    for code, label in items[1:]:
        expr = expr.when(c == code, F.lit(label))
    return expr


def decode_or_blank(c: ColumnOrName, mapping: Mapping[int, str]) -> Column:
    """Like `decode`, but an unknown or NULL code gives ''."""
    return F.coalesce(decode(c, mapping), F.lit(""))


def yes_no(c: ColumnOrName, yes: int = 1065) -> Column:
    """'Sim' for the yes answer; anything else, NULL included, is 'Não'."""
    return F.when(_col(c) == yes, F.lit("Sim")).otherwise(F.lit("Não"))


def full_name(given: ColumnOrName, middle: ColumnOrName, family: ColumnOrName) -> Column:
    """Three parts joined by single spaces, NULL parts as ''; never trimmed."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (given, middle, family)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def address(*parts: ColumnOrName) -> Column:
    """Parts joined by '; ', skipping NULL parts and keeping ''; '' when all are NULL."""
    return F.concat_ws("; ", *[_col(p) for p in parts])


def day(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp; a string that is not a date gives NULL."""
    return F.to_date(_col(ts))


def today() -> Column:
    return F.current_date()


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birthdate: ColumnOrName, as_of: dt.date | Column) -> Column:
    """Completed years on `as_of`; a birthday on `as_of` counts.  NULL birthdate gives NULL,
    and a birthdate less than a year after `as_of` gives 0.

    Born 29 February, a person turns a year older on 1 March in other years.
    """
    b = _col(birthdate)
    a = _lit_date(as_of)
    return ((_yyyymmdd(a) - _yyyymmdd(b)) / F.lit(10000)).cast("bigint")


def reporting_period(d: ColumnOrName, cutoff_day: int = 21, calendar: bool = False) -> Column:
    """'yyyyMM' of a reporting month that runs from the 21st to the 20th.

    A date on or after `cutoff_day` belongs to the next month.  The default shifts
    it by 30 days, as the published report does, so 31 January (and 30 January
    outside leap years) lands in March; `calendar=True` moves it one calendar
    month instead.  NULL stays NULL.
    """
    c = _col(d)
    later = F.add_months(c, 1) if calendar else F.date_add(c, 30)
    return F.date_format(F.when(F.dayofmonth(c) >= cutoff_day, later).otherwise(c), "yyyyMM")


def live(voided: ColumnOrName = "voided") -> Column:
    """Not soft-deleted (voided = 0)."""
    return _col(voided) == 0


def present(c: ColumnOrName) -> Column:
    """Not NULL and not blank once trailing spaces are removed."""
    c = _col(c)
    return c.isNotNull() & (F.rtrim(c) != F.lit(""))


def absent(c: ColumnOrName) -> Column:
    return _col(c).isNull()


def in_days(ts: ColumnOrName, start: dt.date | None = None, end: dt.date | None = None,
            end_inclusive: bool = True) -> Column:
    """Whole-day window on the calendar date of `ts`; either bound may be open."""
    d = F.to_date(_col(ts))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & ((d <= F.lit(end)) if end_inclusive else (d < F.lit(end)))
    return cond


def matches_any(rules: Iterable[Iterable[Column]]) -> Column:
    """OR of AND-rules; an unknown (NULL) comparison counts as false."""
    ands = [reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in rule]) for rule in rules]
    return reduce(lambda a, b: a | b, ands)
