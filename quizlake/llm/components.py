"""Connected components of a large set of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``root``, for links ``a``, ``b``.

    Each pass joins every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise (Kiveris et al., 2014). Passes end when the links
    no longer change; their number grows with the logarithm of the nodes.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
