"""Erasing learners who have been inactive for long, while their answers stay, anonymous."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.text import normalize_text
from quizlake.session import cut_lineage

UNKNOWN_PRINCIPAL = "app_user"


@dataclass
class Erasure:
    """The report and the three tables as they are afterwards."""

    report: DataFrame
    learners: DataFrame
    live_answers: DataFrame
    rounds: DataFrame


def erase_inactive(learners: DataFrame, attempts: DataFrame, live_answers: DataFrame, rounds: DataFrame, cutoff: str) -> Erasure:
    """Erase the learners whose last answer or quiz round is before ``cutoff``; those without any stay.

    An address is freed if only erased learners have it. Their user rows go, also those without an id but
    with a freed address; in live answers and rounds, freed addresses become ``app_user``. The report has a row per
    erased learner; rows that concern several learners count for each.
    """
    named = learners.withColumn("address", normalize_text(F.col("email")))
    owners = cut_lineage(named.where("user_id IS NOT NULL").select("user_id", "address").distinct())
    address = normalize_text(F.col("principal")).alias("address")
    by_address = lambda rows, time: rows.groupBy(address).agg(F.max(time).alias("at"), F.count("*").alias("n"))
    answered, started = cut_lineage(by_address(live_answers, "answered_at")), cut_lineage(by_address(rounds, "started_at"))
    active = (attempts.groupBy("user_id").agg(F.max("answered_at").alias("at"))
              .unionByName(owners.join(answered.unionByName(started), "address").select("user_id", "at"))
              .groupBy("user_id").agg(F.max("at").alias("last_active")))
    erased = cut_lineage(active.where(F.col("last_active") < F.lit(cutoff).cast("timestamp"))
                         .join(owners.select("user_id").distinct(), "user_id", "left_semi"))
    gone = erased.select("user_id", F.lit(True).alias("gone"))
    freed = (owners.where("address IS NOT NULL").join(gone, "user_id", "left").groupBy("address")
             .agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("freed")).where("freed"))
    freed = cut_lineage(freed)
    marked = named.join(gone, "user_id", "left").join(freed, "address", "left").withColumn(
        "removed", F.coalesce("gone", F.lit(False)) | (F.col("user_id").isNull() & F.coalesce("freed", F.lit(False))))
    removed = cut_lineage(marked.where("removed").groupBy("user_id", "address").agg(F.count("*").alias("n")))
    theirs = cut_lineage(owners.join(freed, "address").select("user_id", "address"))
    shared = (theirs.join(removed.withColumnRenamed("user_id", "other"), "address")
              .where(~F.col("user_id").eqNullSafe(F.col("other"))).select("user_id", "n"))
    rows = removed.where("user_id IS NOT NULL").select("user_id", "n").unionByName(shared)
    report = erased
    for name, counts in {"learner_rows": rows, "live_answers": theirs.join(answered, "address"), "rounds": theirs.join(started, "address")}.items():
        report = report.join(counts.groupBy("user_id").agg(F.sum("n").alias(name)), "user_id", "left")

    def anonymous(rows: DataFrame) -> DataFrame:
        free = rows.withColumn("address", address).join(freed, "address", "left")
        return free.withColumn("principal", F.when(F.col("freed"), UNKNOWN_PRINCIPAL).otherwise(F.col("principal"))).select(*rows.columns)

    return Erasure(report.fillna(0, ["learner_rows", "live_answers", "rounds"]),
                   marked.where("NOT removed").select(*learners.columns), anonymous(live_answers), anonymous(rounds))
