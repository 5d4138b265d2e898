"""Join and set operators: graph hops, anti and semi joins, text-keyed lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(c: Column | str) -> Column:
    """Comparison form of a text key: case folded, trailing spaces removed.

    Leading spaces and accents still count.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def oriented_edges(edges: DataFrame, a: str = "person_a", b: str = "person_b",
                   a_label: str = "a_is_to_b", b_label: str = "b_is_to_a",
                   keep: Sequence[str] = ("site", "relationship")) -> DataFrame:
    """Both directions of every edge as (person_id, neighbour_id, label).

    From B's side the neighbour is A and is labelled with what A is to B; from A's
    side the neighbour is B, labelled with what B is to A.  One pass over the
    edges: each row is exploded into its two orientations, no self join.
    """
    both = F.explode(F.array(
        F.struct(F.col(b).alias("person_id"), F.col(a).alias("neighbour_id"), F.col(a_label).alias("label")),
        F.struct(F.col(a).alias("person_id"), F.col(b).alias("neighbour_id"), F.col(b_label).alias("label")),
    )).alias("_o")
    return edges.select(*keep, both).select(*keep, "_o.person_id", "_o.neighbour_id", "_o.label")


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union by column name."""
    return a.unionByName(b).distinct()


def union_fill(*dfs: DataFrame) -> DataFrame:
    """Appends by column name, filling columns a frame lacks with NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def leaf_rows(rows: DataFrame, children: DataFrame, keys: Sequence[str], id_col: str,
              parent_col: str) -> DataFrame:
    """Rows that no row of `children` points to through `parent_col` (NOT EXISTS)."""
    parents = (children.filter(F.col(parent_col).isNotNull())
               .select(*keys, F.col(parent_col).alias(id_col)).distinct())
    return rows.join(parents, [*keys, id_col], "left_anti")


def mark_parents(rows: DataFrame, children: DataFrame, keys: Sequence[str], id_col: str, parent_col: str,
                 out: str = "has_children") -> DataFrame:
    """Adds a flag telling whether any row of `children` names the row as its parent."""
    parents = (children.filter(F.col(parent_col).isNotNull())
               .select(*keys, F.col(parent_col).alias(id_col)).distinct().withColumn(out, F.lit(True)))
    return (rows.join(parents, [*keys, id_col], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))))


def members_between(df: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `df` with at least one row in `members` (EXISTS); filter members first."""
    return df.join(members.select(*keys), list(keys), "left_semi")


def resolve_text_key(df: DataFrame, text_col: str, dim: DataFrame, dim_key: str,
                     on: Sequence[str] = ("site",)) -> DataFrame:
    """Joins `dim` rows whose `dim_key` equals `text_col` ignoring case and trailing spaces."""
    d = dim.withColumn("_tk", text_key(dim_key))
    left = df.withColumn("_tk", text_key(text_col))
    return left.join(d, [*on, "_tk"], "inner").drop("_tk")


def pivot_rows(rows: DataFrame, facts: DataFrame, keys: Sequence[str], pivots: dict[str, Column]) -> DataFrame:
    """EAV to columns: one grouped aggregate of `facts` per key, left-joined to `rows`.

    `pivots` maps output names to aggregate expressions over `facts`; a row with
    no fact keeps NULLs.
    """
    wide = facts.groupBy(*keys).agg(*[agg.alias(name) for name, agg in pivots.items()])
    return rows.join(wide, list(keys), "left")


# A key with more rows than this is joined by broadcast.
HEAVY_ROWS = 1_000_000


def join_per_key(df: DataFrame, per_key: DataFrame, keys: Sequence[str], n: str, heavy: int = HEAVY_ROWS) -> DataFrame:
    """Inner join with a table of one row per key, whose column `n` counts the key's rows in `df`.

    Rows of a key with more than `heavy` rows stay where they are and get its partner
    by broadcast; only the other rows are shuffled, so no key fills a task.  Of R rows
    at most R / `heavy` partners are broadcast.  `df` is read twice: store it first.
    `n` is dropped.
    """
    partners = F.broadcast(per_key.filter(F.col(n) > heavy).drop(n))
    rest = df.join(partners.select(*keys), list(keys), "left_anti")
    return df.join(partners, list(keys)).unionByName(rest.join(per_key.filter(F.col(n) <= heavy).drop(n), list(keys)))
