"""The answer star schema: fact table, answer unions and the live fold-in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.metrics import outcome_bool, outcome_int
from quizlake.functions.text import normalize_text

FACT_COLUMNS = ["attempt_id", "user_id", "question_id", "domain", "is_correct", "mode",
                "session_id", "answered_at"]

ALL_ATTEMPTS_COLUMNS = ["source", "actor", "question_id", "domain", "is_correct", "mode",
                        "answered_at"]

APP_ATTEMPT_COLUMNS = ["attempt_id", "principal", "session_id", "mode", "question_id",
                       "domain", "is_correct", "answered_at"]

# Declared schema of the live answer table written by the quiz app.
APP_ATTEMPTS_SCHEMA = ("attempt_id STRING, principal STRING, session_id STRING, mode STRING, "
                       "question_id BIGINT, domain STRING, is_correct INT, answered_at TIMESTAMP")


def fact_attempt(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Cleaned answers joined to cleaned questions to carry the domain.

    Inner equi-join on ``question_id``: answers to unknown questions drop out,
    answers of unknown users stay, and a question with two cleaned rows gives
    each of its answers two rows. The join strategy (broadcast or shuffle) is
    left to AQE, since the question bank grows with the data.
    """
    return (attempts.join(questions.select("question_id", "domain"), "question_id")
                    .select(*FACT_COLUMNS))


def all_attempts(fact: DataFrame, app_attempts: DataFrame) -> DataFrame:
    """History and raw live answers as one stream labelled by source.

    History actors are user ids as text, live actors the principal; live
    domains stay raw and a live outcome of 2 counts as true.
    """
    seed = fact.select(
        F.lit("seed").alias("source"),
        F.col("user_id").cast("string").alias("actor"),
        "question_id", "domain", "is_correct", "mode", "answered_at")
    app = app_attempts.select(
        F.lit("app").alias("source"),
        F.col("principal").alias("actor"),
        "question_id", "domain",
        outcome_bool(F.col("is_correct")).alias("is_correct"),
        "mode", "answered_at")
    return seed.unionByName(app)


def outcome_union(fact: DataFrame, gated_live: DataFrame) -> DataFrame:
    """Domain and integer outcome from history and from gated live answers."""
    return (fact.select("domain", outcome_int(F.col("is_correct")).alias("is_correct"))
                .unionByName(gated_live.select("domain", F.col("is_correct").cast("int"))))


def fact_with_live(fact: DataFrame, app_attempts: DataFrame, questions: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Live answers folded into the fact shape, principal linked to a learner by email.

    Each live answer takes the cleaned question's domain (one row per cleaned
    question row) and the ids of learners whose cleaned email equals the
    trimmed, lower-cased principal; unmatched principals keep a null id.
    """
    history = fact.select(F.col("attempt_id").cast("string").alias("attempt_id"),
                          *FACT_COLUMNS[1:])
    by_email = users.select(F.col("email").alias("_email"), "user_id").distinct()
    live = (app_attempts
            .select(F.col("attempt_id"), normalize_text(F.col("principal")).alias("_email"),
                    "question_id", "session_id", "answered_at",
                    outcome_bool(F.col("is_correct")).alias("is_correct"))
            .join(questions.select("question_id", "domain"), "question_id")
            .join(by_email, "_email", "left")
            .select("attempt_id", "user_id", "question_id", "domain", "is_correct",
                    F.lit("app").alias("mode"), "session_id", "answered_at"))
    return history.unionByName(live)


def attempt_enriched(fact: DataFrame, governed_users: DataFrame) -> DataFrame:
    """Answers joined to the governed user dimension (inner, on ``user_id``)."""
    return (fact.join(governed_users, "user_id")
                .select("attempt_id", "user_id", "display_name", "email", "region",
                        "department", "question_id", "domain", "is_correct", "mode",
                        "answered_at"))
