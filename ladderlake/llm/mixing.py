"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the words that the mix should have. Its documents
are laid end to end, each as long as its expected number of copies; one random
offset is drawn for the source, and a document is taken once for every whole
number that falls within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
STEPS = 16  # size classes for each doubling of the size


def word_count(text: str) -> Column:
    """The number of runs without ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all sizes. No target passes ``most`` times its source's
    size; what is over goes to the others by weight. The table has one row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    rows = sizes.select("*", weight.alias("weight"), (most * F.col("source_size")).alias("top"), (share * F.sum("source_size").over(everything)).alias("budget"))
    # Sources reach their top in the order of top per weight; the level is right once no later source is above its own.
    order = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("top").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("budget") - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.select("*", F.row_number().over(order).alias("place"), level.alias("level"))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("top"), F.struct("place", "level"))
    rows = rows.withColumn("fits", F.min(fits).over(everything))
    target = F.least(F.coalesce(F.col("fits.level") * F.col("weight"), "top"), "top")
    return rows.select(*sizes.columns, target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 0) -> DataFrame:
    """All rows of ``docs(doc_id, text, source, ...)`` with ``mix``: size, source_size, target and copies.

    A document's size is its number of words. All documents of a source have the
    same expected number of copies, its target over its size, and are laid out by
    size, so that the copies' words come near the target. Places are counted
    within classes of size and then across them, so a source of any size is
    shared out among tasks. Null and blank texts have size 0 and are placed like
    others; documents of a source without words are not taken. Repeated rows are
    placed each for itself. The same rows and seed give the same mix.
    """
    docs = docs.drop("mix")
    own = "mix_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    key, size, ident, step, salt, row = (own + c for c in ("key", "size", "ident", "step", "salt", "row"))
    salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = docs.select(
        "*",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(key),  # a null source is one of its own
        word_count("text").alias(size),
        F.xxhash64("doc_id", "text").alias(ident),
    )
    held = held.select("*", F.floor(F.log2(F.col(size) + 1) * STEPS).cast("int").alias(step), F.pmod(ident, F.lit(salts)).cast("int").alias(salt))
    classes = saved(held.groupBy(key, step, salt).agg(F.first("source").alias("source"), F.count("*").alias("n"), F.sum(size).alias("words")), "classes")
    targets = source_targets(classes.groupBy(key).agg(F.first("source").alias("source"), F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy(key).orderBy(step, salt).rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    facts = F.struct(F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), "source_size", "target", rate.alias("rate"))
    offset = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / (1 << 30)
    classes = classes.drop("source").join(targets, key).select(key, step, salt, facts.alias("mix"))
    placed = held.withColumn(row, F.row_number().over(Window.partitionBy(key, step, salt).orderBy(size, ident)))
    joined = placed.join(classes, [key, step, salt])
    end, rate = F.col("mix.before") + F.col(row), F.col("mix.rate")
    copies = F.least(F.floor(offset + end * rate) - F.floor(offset + (end - 1) * rate), F.ceil(rate)).cast("int")
    return joined.select(*[f"`{c}`" for c in docs.columns], F.struct(F.col(size).alias("size"), "mix.source_size", "mix.target", copies.alias("copies")).alias("mix"))
