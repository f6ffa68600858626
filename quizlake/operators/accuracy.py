"""Accuracy reports over the answer tables.

Two denominators exist on purpose: the learner-domain table divides by all
answers (a missing outcome counts as wrong), while the reporting views divide
by answers that have an outcome. Counts are always kept beside percentages so
that coarser reports re-aggregate counts, never percentages.

Large inputs are aggregated before they are joined: per-user or per-question
counts are a tiny fraction of the answer rows, and a learner or question that
holds a large share of all answers collapses to one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.metrics import (count_answered, count_true, count_true_or_zero,
                                        pct_half_even_whole, pct_half_up_1dp)
from quizlake.operators.ranking import rank_small, with_position


def outcome_counts(df: DataFrame, keys: Sequence[str], outcome: str = "is_correct") -> DataFrame:
    """Per group: ``attempts`` (rows), ``answered`` (non-null outcomes), ``correct``.

    ``correct`` counts true outcomes and is null when no outcome is present.
    """
    o = F.col(outcome)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"),
                                 count_answered(o).alias("answered"),
                                 count_true(o).alias("correct"))


def accuracy_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The shared metric under both denominators.

    ``accuracy_all_pct`` divides by all rows, ``accuracy_pct`` by rows with
    an outcome; both rounded half up to one decimal.
    """
    return (outcome_counts(df, keys)
            .withColumn("accuracy_all_pct", pct_half_up_1dp("correct", "attempts"))
            .withColumn("accuracy_pct", pct_half_up_1dp("correct", "answered")))


def user_domain_accuracy(fact: DataFrame) -> DataFrame:
    """Accuracy of each learner in each domain; null outcomes count as wrong."""
    return (outcome_counts(fact, ["user_id", "domain"])
            .select("user_id", "domain", "attempts", "correct",
                    pct_half_up_1dp("correct", "attempts").alias("accuracy_pct")))


def domain_rollup(user_domain: DataFrame) -> DataFrame:
    """Learner-domain rows rolled up to domains, weighted by answers.

    Re-aggregates the stored counts, so it equals aggregating the fact table
    by domain with all rows as denominator. Ranked lowest accuracy first.
    """
    rolled = (user_domain.groupBy("domain")
              .agg(F.sum("attempts").cast("bigint").alias("attempts"),
                   F.sum("correct").cast("bigint").alias("_correct"))
              .select("domain", "attempts", pct_half_up_1dp("_correct", "attempts").alias("acc")))
    return rank_small(rolled, [F.col("acc").asc_nulls_last(), F.col("domain").asc_nulls_last()])


def domain_summary(answers: DataFrame) -> DataFrame:
    """Accuracy by domain as it stands in the answer union (raw live domains stay apart)."""
    return (outcome_counts(answers, ["domain"])
            .select("domain", "attempts", "correct",
                    pct_half_up_1dp("correct", "answered").alias("accuracy_pct")))


def domains_weakest_first(summary: DataFrame) -> DataFrame:
    """The domain summary ranked from the weakest domain."""
    return rank_small(summary, [F.col("accuracy_pct").asc_nulls_last(),
                                F.col("domain").asc_nulls_last()])


def source_counts(answers: DataFrame) -> DataFrame:
    """Answers per source, to check that history and live answers both arrive."""
    return answers.groupBy("source").agg(F.count(F.lit(1)).alias("attempts"))


def source_accuracy(answers: DataFrame) -> DataFrame:
    """Live app accuracy against historical accuracy."""
    return (outcome_counts(answers, ["source"])
            .select("source", "attempts", "correct",
                    pct_half_up_1dp("correct", "answered").alias("accuracy_pct")))


def region_summary(fact: DataFrame, governed_users: DataFrame) -> DataFrame:
    """Accuracy by learner region over history, for the users a reader may see.

    Equivalent to joining every answer to the governed users and grouping by
    region, but answers are first reduced to per-user counts, so the join
    moves one row per learner instead of one per answer. A learner with
    several visible cleaned rows counts its answers once per row, as the
    row-level join would.
    """
    per_user = (fact.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     count_answered(F.col("is_correct")).alias("_answered"),
                     count_true_or_zero(F.col("is_correct")).alias("_true")))
    return (per_user.join(governed_users.select("user_id", "region"), "user_id")
            .groupBy("region")
            .agg(F.sum("_rows").cast("bigint").alias("attempts"),
                 F.sum("_answered").cast("bigint").alias("_n"),
                 F.sum("_true").cast("bigint").alias("_c"))
            .select("region", "attempts", pct_half_up_1dp("_c", "_n").alias("accuracy_pct")))


def region_comparison(summary: DataFrame) -> DataFrame:
    """Visible regions ranked by accuracy, lowest first."""
    return rank_small(summary, [F.col("accuracy_pct").asc_nulls_last(),
                                F.col("region").asc_nulls_last()])


def hard_questions_unranked(answers: DataFrame, questions: DataFrame,
                            min_attempts: int = 3) -> DataFrame:
    """Accuracy per (question, answer domain, question text) with enough answers.

    Answers are counted per (question, domain) before the join; joining those
    counts to every cleaned row of the question and summing reproduces the
    row-level join exactly, including questions with several cleaned rows.
    """
    per_question = (answers.where(F.col("question_id").isNotNull())
                    .groupBy("question_id", "domain")
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         count_answered(F.col("is_correct")).alias("_answered"),
                         count_true_or_zero(F.col("is_correct")).alias("_true")))
    return (per_question.join(questions.select("question_id", "question"), "question_id")
            .groupBy("question_id", "domain", "question")
            .agg(F.sum("_rows").cast("bigint").alias("attempts"),
                 F.sum("_answered").cast("bigint").alias("_n"),
                 F.sum("_true").cast("bigint").alias("_c"))
            .where(F.col("attempts") >= F.lit(min_attempts))
            .select("question_id", "domain", "question", "attempts",
                    pct_half_up_1dp("_c", "_n").alias("accuracy_pct")))


def hard_questions(answers: DataFrame, questions: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Hardest questions first: ranked by accuracy, then question, domain and text."""
    return with_position(hard_questions_unranked(answers, questions, min_attempts),
                         [F.col("accuracy_pct").asc_nulls_last(),
                          F.col("question_id").asc_nulls_first(),
                          F.col("domain").asc_nulls_first(),
                          F.col("question").asc_nulls_first()], "rank")


def questions_below(hard: DataFrame, threshold: float = 50) -> DataFrame:
    """Questions strictly under ``threshold`` percent accuracy, with their text."""
    return (hard.where(F.col("accuracy_pct") < F.lit(float(threshold)))
                .select("question_id", "domain", "question", "attempts", "accuracy_pct"))


def weakest_domain(answers: DataFrame) -> DataFrame:
    """Each actor's lowest-accuracy domain; ties go to the smallest domain.

    Two aggregations, both combined map-side: counts per (actor, domain), then
    the minimum (accuracy, domain) pair per actor. A struct minimum compares
    strings by code point, which is the required tie-break.
    """
    per_domain = (outcome_counts(answers.where(F.col("domain").isNotNull()), ["actor", "domain"])
                  .select("actor", "domain", "attempts",
                          pct_half_up_1dp("correct", "answered").alias("accuracy_pct"))
                  .where(F.col("accuracy_pct").isNotNull()))
    best = per_domain.groupBy("actor").agg(
        F.min(F.struct("accuracy_pct", "domain", "attempts")).alias("_w"))
    return best.select("actor", "_w.domain", "_w.attempts", "_w.accuracy_pct")


def session_percentages(fact: DataFrame) -> DataFrame:
    """Each historical session as a percentage, half up to 0.1 and half even to 1."""
    return (fact.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("total"),
                 count_true_or_zero(F.col("is_correct")).alias("correct"))
            .select("session_id", "total", "correct",
                    pct_half_up_1dp("correct", "total").alias("pct_1dp"),
                    pct_half_even_whole("correct", "total").alias("pct_whole")))


def sorted_report(user_domain: DataFrame) -> DataFrame:
    """Learner-domain rows in ascending accuracy with a repeatable 1-based position."""
    return with_position(user_domain.select("user_id", "domain", "attempts", "accuracy_pct"),
                         [F.col("accuracy_pct").asc_nulls_first(),
                          F.col("user_id").asc_nulls_first(),
                          F.col("domain").asc_nulls_first()], "position")


def approx_distinct_actors(answers: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct actors per domain, with the exact answer count.

    Uses mergeable HLL sketches (relative standard error about 1.6% at
    ``lg_k = 12``), built per task and merged, so a domain holding most
    answers never gathers its actors in one place. Small counts are exact:
    the sketch keeps individual hashes until it fills.
    """
    return (answers.groupBy("domain")
            .agg(F.hll_sketch_agg(F.col("actor"), lg_k).alias("_sketch"),
                 F.count(F.lit(1)).alias("attempts"))
            .select("domain", F.hll_sketch_estimate("_sketch").cast("bigint").alias("actors"),
                    "attempts"))


def learner_progress(fact: DataFrame) -> DataFrame:
    """Weekly accuracy per learner and the change since the learner's previous active week.

    Answers are first counted per (learner, week), so the window that looks
    back one week runs over at most one row per week per learner, however
    many answers a learner gives. Weeks start on Monday (UTC); answers
    without a time are left out.
    """
    weekly = (fact.where(F.col("answered_at").isNotNull())
              .groupBy("user_id", F.to_date(F.date_trunc("week", F.col("answered_at"))).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("attempts"),
                   count_answered(F.col("is_correct")).alias("_answered"),
                   count_true_or_zero(F.col("is_correct")).alias("correct"))
              .select("user_id", "week_start", "attempts", "correct",
                      pct_half_up_1dp("correct", "_answered").alias("accuracy_pct")))
    previous = F.lag("accuracy_pct").over(Window.partitionBy("user_id").orderBy("week_start"))
    return (weekly.withColumn("previous_pct", previous)
            .withColumn("change_pct", F.round(F.col("accuracy_pct") - F.col("previous_pct"), 1)))


def item_discrimination(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Classical discrimination index per question: upper-third minus lower-third accuracy.

    Learners are scored by their overall accuracy on answers with an outcome.
    The tertile cut points come from one approximate-percentile sketch
    (mergeable, rank error at most 1/``accuracy``), used as a scalar, so no
    task holds every score. Learners at or above the upper cut form the
    upper group, those at or below the lower cut the lower group. A question
    that strong and weak learners answer equally well scores near 0.
    """
    answered = fact.where(F.col("is_correct").isNotNull())
    scores = (answered.groupBy("user_id")
              .agg(F.avg(F.col("is_correct").cast("double")).alias("_score")))
    cuts = scores.agg(F.percentile_approx("_score", [1 / 3, 2 / 3], accuracy).alias("_c")).scalar()
    groups = scores.select(
        "user_id",
        F.when(F.col("_score") >= cuts[1], "upper").when(F.col("_score") <= cuts[0], "lower")
        .alias("_group")).where(F.col("_group").isNotNull())
    per = (answered.groupBy("user_id", "question_id")
           .agg(F.count(F.lit(1)).alias("_n"), count_true_or_zero(F.col("is_correct")).alias("_k"))
           .join(groups, "user_id")
           .groupBy("question_id")
           .agg(F.sum(F.when(F.col("_group") == "upper", F.col("_n"))).cast("bigint").alias("upper_answers"),
                F.sum(F.when(F.col("_group") == "upper", F.col("_k"))).cast("bigint").alias("_uk"),
                F.sum(F.when(F.col("_group") == "lower", F.col("_n"))).cast("bigint").alias("lower_answers"),
                F.sum(F.when(F.col("_group") == "lower", F.col("_k"))).cast("bigint").alias("_lk")))
    return per.select("question_id", "upper_answers", "lower_answers",
                      pct_half_up_1dp("_uk", "upper_answers").alias("upper_pct"),
                      pct_half_up_1dp("_lk", "lower_answers").alias("lower_pct"),
                      F.round(pct_half_up_1dp("_uk", "upper_answers")
                              - pct_half_up_1dp("_lk", "lower_answers"), 1).alias("discrimination"))


def review_list(answers: DataFrame) -> DataFrame:
    """Per learner, the questions whose latest answer is wrong.

    ``answers`` has the fact table's columns. Answers without learner, outcome or
    time are left out, and an answer id counts once per learner and question. Of
    several answers at the latest time, one wrong one is enough.
    """
    wrong = (~F.col("is_correct")).alias("wrong")
    each = (answers.where("user_id IS NOT NULL AND is_correct IS NOT NULL AND answered_at IS NOT NULL")
            .groupBy("user_id", "question_id", "attempt_id")
            .agg(F.max(F.struct("answered_at", wrong)).alias("last"), F.bool_or(wrong).alias("wrong")))
    return (each.groupBy("user_id", "question_id")
            .agg(F.max("last").alias("last"), F.count("*").alias("answers"), F.count_if("wrong").alias("wrong"))
            .where("last.wrong")
            .select("user_id", "question_id", F.col("last.answered_at").alias("last_answered_at"), "answers", "wrong"))


def accuracy_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Learner-domain rows whose answers or correct answers differ between two states of the table.

    A row missing on one side counts as no answers there.
    """
    old = before.select(*[F.col(c).alias(f"_{c}") for c in before.columns], F.lit(True).alias("_old"))
    new = after.withColumn("_new", F.lit(True))
    both = new.join(old, F.col("user_id").eqNullSafe(F.col("_user_id")) & F.col("domain").eqNullSafe(F.col("_domain")), "full")
    counted = lambda side, name: F.when(F.col(side), F.col(name)).otherwise(F.lit(0)).cast("bigint")
    return both.select(
        F.coalesce("user_id", "_user_id").alias("user_id"), F.coalesce("domain", "_domain").alias("domain"),
        counted("_old", "_attempts").alias("attempts_before"), counted("_old", "_correct").alias("correct_before"),
        F.col("_accuracy_pct").alias("accuracy_before"), counted("_new", "attempts").alias("attempts"),
        counted("_new", "correct").alias("correct"), "accuracy_pct",
    ).where("attempts <> attempts_before OR NOT correct <=> correct_before")
