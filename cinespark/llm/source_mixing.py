"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a target and from it a
repetition rate, and a document is taken floor(rate) times plus once more with
the remaining fraction as probability.  That draw comes from a hash of the
document's id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.texts import free_name

WEIGHTS = (5, 2, 1)


def word_count(text: str | Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``total`` times all words.  A target is at most ``most`` times its source;
    what is above goes to the others by weight.  So every source below its
    limit gets the same words per weight, the level at which the targets add
    up.  Sorted by the level at which each reaches its limit, a source is full
    when the level left by the ones before it is higher.

    The windows run over one row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(most)
    rows = sizes.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * F.lit(total) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rows = rows.withColumn("level", wanted / F.sum("weight").over(rest))
    # The first source that is not full has the highest level of those.
    level = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything)
    return (
        rows.withColumn("level", level)
        .withColumn("target", F.least(limit, F.coalesce(F.col("weight") * F.col("level"), limit)).cast("double"))
        .select("source", "source_size", "target")
    )


def with_shares(docs: DataFrame, name: str, weights: tuple[int, ...], total: float, seed: int) -> DataFrame:
    """``docs`` and a struct column ``name`` with ``size``, ``source_size``, ``target`` and ``copies`` of each row."""
    per_source = docs.select("source", word_count("text").alias("size")).groupBy("source")
    shares = targets(per_source.agg(F.sum("size").alias("source_size")), weights, total)
    size, share = F.col(name), F.col(f"{name}_")
    rate = F.when(share["source_size"] > 0, share["target"] / share["source_size"]).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")
    values = size.alias("size"), share["source_size"].alias("source_size"), share["target"].alias("target"), copies.alias("copies")
    # Counted before the join, which need not move the texts then.
    sized = docs.withColumn(name, word_count("text"))
    joined = sized.join(shares.select(F.struct("*").alias(f"{name}_")), F.col("source").eqNullSafe(share["source"]), "left")
    return joined.withColumn(name, F.struct(*values)).drop(f"{name}_")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    A NULL text has no words.  A source without words has target 0 and takes
    no copies.  Rows that repeat a document draw alike.  The four new columns
    replace columns of the same names.
    """
    rows = docs.drop("size", "source_size", "target", "copies")
    name = free_name(rows)
    return with_shares(rows, name, weights, total, seed).select("*", f"{name}.*").drop(name)


def repeat_rows(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, seed: int = 17) -> DataFrame:
    """Each row of ``docs``, all its columns, as often as the ``copies`` of ``mix`` say."""
    name = free_name(docs)
    rows = with_shares(docs, name, weights, total, seed)
    return rows.withColumn(name, F.explode(F.array_repeat(F.lit(1), F.col(name)["copies"].cast("int")))).drop(name)
