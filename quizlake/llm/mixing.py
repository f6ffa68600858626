"""Mixing sources to target weights, measured in words.

Each source gets a share of a word budget. Whole passes over a source come
first; what is then left of its target is drawn without replacement by
Efraimidis-Spirakis sampling: every document gets an exponential key divided by
its quality weight, and the smallest keys are taken up to the budget. The
running sums behind that cut come from a histogram of keys, so a source of any
size is never ordered in one task: only the keys of one histogram bin are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.session import cut_lineage

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_PASSES = 2.0
#: Histogram bins per unit of a key. At any quality weight, about one in 11,000 keys at most falls into one bin.
KEY_BINS = 1 << 12
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#$%&*|<>{}^~\\]"


def quality_weight(text: Column, words: Column) -> Column:
    """1 for plain prose, down to 0.05 as symbols per word approach one."""
    return F.greatest(F.lit(0.05), 1 - F.regexp_count(text, F.lit(SYMBOL)) / F.greatest(words, F.lit(1)))


def targets(sources: DataFrame, weights=WEIGHTS, budget=BUDGET, most=MOST_PASSES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Weights repeat over the sources in code-point order, null last. A target is
    level x weight, but at most ``most`` times its source; the level is the one
    at which all targets add up to the budget. Sources fill up in the order of
    size / weight, so running sums over that order give the level.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                       ((F.row_number().over(order) - 1) % len(weights) + 1)))
    full_at = ranked.withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    up_to = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = up_to.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((budget * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(up_to.rowsBetween(0, Window.unboundedFollowing)))
    levels = full_at.withColumn("level", level)
    # The level holds from the first source that it leaves below its cap.
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(whole)
    return levels.withColumn("reached", reached).select(
        "source", "source_size", F.coalesce(F.least(F.col("cap"), F.col("reached.level") * F.col("weight")),
                                            F.col("cap")).alias("target"))


def mixed(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """doc_id, source, size, source_size, target and the ``copies`` that the mix takes.

    A null text has size 0. A source without words has target 0 and is not taken.
    Keys depend on doc_id, size and seed alone, so reruns agree; rows that are equal
    in both share a key and are taken in any order.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size"), quality_weight(text, words).alias("quality"))
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    # The logarithm keeps the keys' order, and a quality weight only shifts it: no keys crowd or round to one value.
    sized = cut_lineage(sized.withColumn("key", F.log(-F.log(u)) - F.log("quality")))
    bins = sized.groupBy("source", F.floor(F.col("key") * KEY_BINS).alias("bin")).agg(F.sum("size").alias("bin_size"))
    bins = cut_lineage(bins)
    goals = targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), **shares)
    goals = cut_lineage(goals.select(
        F.col("source").alias("of"), "source_size", "target",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("passes"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    same = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cut = (bins.withColumn("before", F.coalesce(F.sum("bin_size").over(running), F.lit(0)))
           .join(goals, same).where("before < rest and before + bin_size >= rest")
           .groupBy(F.col("source").alias("cut_of")).agg(F.min(F.struct("bin", "before")).alias("cut")))
    goals = cut_lineage(goals.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of"))
    rows = sized.join(goals, same).drop("of").withColumn("bin", F.floor(F.col("key") * KEY_BINS))
    inside = rows.where("bin = cut.bin")
    order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # A document is in when the budget ends behind its middle: the nearest sum is kept.
    inside = inside.withColumn("in", F.col("cut.before") + F.sum("size").over(order) - F.col("size") / 2 <= F.col("rest"))
    outside = rows.where("cut is null or bin != cut.bin").withColumn("in", F.coalesce(F.expr("bin < cut.bin"), F.lit(False)))
    return outside.unionByName(inside).select("doc_id", "source", "size", "source_size", "target",
                                              (F.col("passes") + F.col("in").cast("int")).cast("int").alias("copies"))


def mix(docs: DataFrame, **shares) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it, or left out."""
    taken = (mixed(docs, **shares).where("copies > 0")
             .groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies")))
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"]))
    names = [f"column{i}" for i in range(len(docs.columns))]  # docs may have columns named as those of taken
    copies = rows.select(*[docs[f"`{c}`"].alias(n) for c, n in zip(docs.columns, names)],
                         F.explode(F.sequence(F.lit(1), taken["taken_copies"])))
    return copies.select(*names).toDF(*docs.columns)
