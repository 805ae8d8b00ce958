"""Generic relational operators: projection, lookup, ranking, filters, counts.

These are small compositions of DataFrame operations, written so that the
physical plan stays distributed:

* per-key top-k uses ``row_number`` filtered to ``<= k``, which Spark turns
  into a partial ``WindowGroupLimit`` before the shuffle, so a hot key sends
  at most ``k`` rows per map task;
* global positions over an unbounded row set are computed from a range-
  partitioned sort and a small per-partition count table, never in one task;
* support filters and duplicate checks pre-aggregate before any join, and the
  joins are left to adaptive execution (runtime broadcast of small sides,
  splitting of skewed partitions).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinespark.functions.columns import ColumnOrName


def project_rename(df: DataFrame, mapping: Mapping[str, str], prefix: str = "") -> DataFrame:
    """Select the keys of ``mapping`` renamed to its values, with an optional prefix."""
    return df.select([F.col(src).alias(prefix + dst) for src, dst in mapping.items()])


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register ``tables`` as temporary views (replacing older ones) and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def lookup(df: DataFrame, column: str, values: DataFrame | Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` (a list or a one-column DataFrame).

    A DataFrame of keys is applied as a left semi join, so any number of
    lookups run as one distributed join instead of a loop on the driver.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(column))
        return df.join(keys, column, "left_semi")
    return df.filter(F.col(column).isin(list(values)))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the selected columns (all columns by default)."""
    return (df.select(*cols) if cols else df).distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def head(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """The first ``n`` rows in a total order (a distributed top-n, no full sort)."""
    return df.orderBy(*order_by).limit(n)


def ranked_head(df: DataFrame, n: int, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``head`` with an explicit 1-based rank column."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` first rows of each key group in a total order, with their rank."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order_by``."""
    return top_k_per_key(df, keys, order_by, 1, "_pick").drop("_pick")


def global_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in a total order, at any scale.

    A plain ``row_number`` over a few large groups runs each group in one
    task.  Here the rows are range-partitioned on (group, order) and sorted
    within partitions; each row is tagged with its partition and offset, the
    tagged rows are checkpointed (so both passes see the same partitioning),
    and a table of per-(partition, group) counts -- at most partitions +
    groups rows -- gives every partition its starting position.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    from cinespark.session import checkpoint_root

    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True).withColumn("_pid", F.shiftright("_rid", 33))
    stats = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    stats = stats.select(
        F.col("_pid").alias("_spid"),
        *[F.col(c).alias(renamed[c]) for c in group_cols],
        F.col("_first"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = [F.col("_pid") == F.col("_spid")] + [
        F.col(c).eqNullSafe(F.col(renamed[c])) for c in group_cols
    ]
    joined = tagged.join(stats, cond)
    position = (F.col("_before") + (F.col("_rid") - F.col("_first")) + 1).cast("int")
    return joined.select(*df.columns, position.alias(position_col))


def large_keys(df: DataFrame, key: str, most: int) -> DataFrame:
    """``(key, parts)`` of keys with more than ``most`` rows: in how many parts of about that size their rows go."""
    from cinespark.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    counts = df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
    return counts.filter(F.col("parts") > 1).checkpoint()


def join_in_parts(df: DataFrame, other: DataFrame, key: str, parts: DataFrame) -> DataFrame:
    """Inner join on ``key`` where the rows of :func:`large_keys` are dealt to several tasks.

    Rows of ``other`` with such a key are repeated for each of its parts.
    """
    part = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("parts")), F.lit(0)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))
    dealt = df.join(F.broadcast(parts), key, "left").withColumn("_part", part).drop("parts")
    copied = other.join(F.broadcast(parts), key, "left").withColumn("_part", copies).drop("parts")
    return dealt.join(copied, [key, "_part"]).drop("_part")


def split_valid(
    df: DataFrame, reason: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); ``reason`` is NULL for valid rows."""
    tagged = df.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return valid, bad


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rating_count") -> DataFrame:
    """Key combinations that occur on more than one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def min_support_filter(
    df: DataFrame, user: str, item: str, min_user: int = 3, min_item: int = 3
) -> DataFrame:
    """Keep rows whose user and item each have enough rows in the unfiltered input.

    Both counts come from the input in one pass (this is not an iterative
    k-core).  Counting is partially aggregated, so a hot item costs one row
    per map task.  The two semi joins look rows up among the kept users and
    items instead of sorting them, so a task's memory doesn't grow with the rows
    of a hot item.
    """
    users = df.groupBy(user).count().filter(F.col("count") >= min_user).select(user)
    items = df.groupBy(item).count().filter(F.col("count") >= min_item).select(item)
    kept = df.join(users.hint("shuffle_hash"), user, "left_semi").join(items.hint("shuffle_hash"), item, "left_semi")
    return kept.select(*df.columns)


def word_count(df: DataFrame, column: str, sep: str = " ", word_col: str = "word") -> DataFrame:
    """Occurrences of each token of ``column`` split on the literal ``sep``.

    Empty tokens and case are kept; NULL values contribute nothing.
    """
    pattern = "".join("\\" + c if not c.isalnum() else c for c in sep)
    words = df.select(F.explode(F.split(F.col(column), pattern, -1)).alias(word_col))
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("count"))


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 10,
    lo: float | None = None,
    hi: float | None = None,
) -> DataFrame:
    """Equal-width bin counts of ``column`` between ``lo`` and ``hi``.

    ``lo``/``hi`` default to the column's minimum and maximum (one scalar
    aggregate).  The last bin is closed; NULL, NaN and out-of-range values are
    skipped; when ``lo == hi`` every value falls in bin 1.  Every bin 1..bins
    is returned, empty ones with count 0.
    """
    spark = df.sparkSession
    value = F.col(column).cast("double")
    clean = df.select(F.when(~F.isnan(value), value).alias("_x")).filter(F.col("_x").isNotNull())
    if lo is None or hi is None:
        row = clean.agg(F.min("_x"), F.max("_x")).first()
        lo = row[0] if lo is None else lo
        hi = row[1] if hi is None else hi
    bins_df = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None or hi is None:
        return bins_df.select(
            "bin",
            F.lit(None).cast("double").alias("bin_lo"),
            F.lit(None).cast("double").alias("bin_hi"),
            F.lit(0).cast("bigint").alias("count"),
        )
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    x = F.col("_x")
    in_range = clean.filter((x >= F.lit(lo)) & (x <= F.lit(hi)))
    if hi == lo:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = in_range.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    b = F.col("bin").cast("double")
    return bins_df.join(counts, "bin", "left").select(
        F.col("bin"),
        (F.lit(lo) + (b - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + b * F.lit(width)).alias("bin_hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count"),
    )
