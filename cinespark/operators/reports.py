"""Generic report operators: cohort comparisons and ranked top lists.

A cohort column holds one audience group's mean vote per row (women, men,
an age band, US voters ...).  These operators compare such columns with each
other or with an attribute, in one scan, and rank rows or groups with total
orders (every ordering ends in a unique key).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.operators.relational import ranked_head


def _lit_name(name: str) -> str:
    return "'" + name.replace("'", "''") + "'"


def cohort_vs_attribute(
    df: DataFrame,
    id_cols: Sequence[str],
    cohorts: Mapping[str, str],
    attr: str,
    above: float,
) -> DataFrame:
    """``(ids..., cohort, vote, attr)`` for every non-NULL cohort vote where ``attr > above``.

    ``cohorts`` maps a cohort name to its vote column; all cohorts are
    unpivoted from one scan with ``stack``.
    """
    items = ", ".join(f"{_lit_name(name)}, `{col}`" for name, col in cohorts.items())
    rows = df.filter(F.col(attr) > above).select(
        *id_cols, attr, F.expr(f"stack({len(cohorts)}, {items}) as (cohort, vote)")
    )
    return rows.filter(F.col("vote").isNotNull()).select(*id_cols, "cohort", "vote", attr)


def cohort_gap_vs_attribute(
    df: DataFrame, id_cols: Sequence[str], a: str, b: str, attr: str, above: float, gap_col: str = "diff"
) -> DataFrame:
    """``a - b`` beside ``attr`` for rows where both votes exist and ``attr > above``."""
    rows = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(attr) > above))
    return rows.select(*id_cols, (F.col(a) - F.col(b)).alias(gap_col), attr)


def cohort_pairs(df: DataFrame, id_cols: Sequence[str], pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``(ids..., pair, a, b)`` for each named pair of vote columns where both exist."""
    items = ", ".join(f"{_lit_name(name)}, `{x}`, `{y}`" for name, (x, y) in pairs.items())
    return (
        df.select(*id_cols, F.expr(f"stack({len(pairs)}, {items}) as (pair, a, b)"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    )


def cohort_gap_by_group(
    df: DataFrame,
    group: str,
    a: str,
    b: str,
    digits: int = 6,
    names: tuple[str, str] = ("female_mean", "male_mean"),
) -> DataFrame:
    """Unweighted means of ``a``, ``b`` and ``a - b`` per ``group``, smallest gap first.

    Rows need both votes.  The output has one row per group -- a small table
    -- ranked by the rounded mean gap, then the group value.
    """
    groups = (
        df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(group)
        .agg(
            F.avg(a).alias(names[0]),
            F.avg(b).alias(names[1]),
            F.avg(F.col(a) - F.col(b)).alias("gap_mean"),
            F.count(F.lit(1)).alias("titles"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.round("gap_mean", digits).asc(), F.col(group).asc_nulls_first()))
    return groups.withColumn("rank", rank.cast("int"))


def top_gap_items(
    df: DataFrame,
    key: str,
    a: str,
    b: str,
    cols: Sequence[str],
    k: int = 10,
    ascending: bool = True,
    digits: int = 6,
    names: tuple[str, str] = ("female", "male"),
) -> DataFrame:
    """The ``k`` rows with the lowest (or highest) ``a - b``, ties by ``key``."""
    gap = F.col(a) - F.col(b)
    rows = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        key, *cols, F.col(a).alias(names[0]), F.col(b).alias(names[1]), gap.alias("gap")
    )
    gap_order = F.round("gap", digits).asc() if ascending else F.round("gap", digits).desc()
    top = ranked_head(rows, k, [gap_order, F.col(key).asc()])
    return top.withColumn("rank", F.col("rank").cast("int"))


def filtered_top_k(df: DataFrame, where: Column, by: str, key: str, k: int = 5) -> DataFrame:
    """The ``k`` rows matching ``where`` with the highest ``by``, ties by ``key``."""
    top = ranked_head(df.filter(where), k, [F.col(by).desc(), F.col(key).asc()])
    return top.withColumn("rank", F.col("rank").cast("int"))


def top_categories(df: DataFrame, col: str, k: int = 20, count_col: str = "films") -> DataFrame:
    """The ``k`` most frequent values of ``col``; NULL is a group and sorts last on ties."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    top = ranked_head(counts, k, [F.col(count_col).desc(), F.col(col).asc_nulls_last()])
    return top.select(F.col("rank").cast("int").alias("rank"), col, count_col)
