"""Exact deduplication that keeps hot texts out of the shuffle.

Texts are equal when their digests after deleting white space are equal.
Misra-Gries counting (``freqItems``) names every digest above a fixed share of
the rows. There are at most ``1 / support`` of them, so their winners are
broadcast and applied where the rows lie. All other digests are grouped and
joined by an ordinary shuffle of small rows; the texts never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A digest with more than this share of all rows counts as hot: at most 1,000 do.
HOT_SHARE = 0.001


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 of the text without white space, and the text's code points."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
                       F.char_length(text).alias("size"))


def winners(rows: DataFrame) -> DataFrame:
    """Per digest: the longest text's doc_id (the smallest on a tie) and the group's size."""
    return rows.groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("size"), F.col("doc_id").isNull(), "doc_id")).getField("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"))


def exact_duplicates(docs: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty. A null doc_id loses to any other on a tie.
    Rows that repeat with the same doc_id are all marked kept when that id wins.
    """
    rows = cut_lineage(digests(docs))
    hot = rows.stat.freqItems(["text_sha256"], hot_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    best = cut_lineage(winners(rows.join(F.broadcast(hot), "text_sha256", "left_semi")))
    rest = rows.join(F.broadcast(best), "text_sha256", "left_anti")
    found = rows.join(F.broadcast(best), "text_sha256").unionByName(rest.join(winners(rest), "text_sha256"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text another one holds."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")  # docs may have a kept_id too
