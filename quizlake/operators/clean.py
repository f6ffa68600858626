"""Cleaning landed rows into the silver tables.

Each function is a plain ``DataFrame -> DataFrame`` transform. Deduplication
is by whole row after normalising (never by id alone), so conflicting
variants of a learner or question stay visible downstream; only answers are
reduced to one row per id, keeping the earliest landing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.metrics import outcome_bool
from quizlake.functions.text import normalize_text, trim_spaces


def _typed(c: Column, dtype: str, lenient: bool) -> Column:
    """Strict ``CAST`` (bad text raises under ANSI) or lenient ``TRY_CAST``."""
    return c.try_cast(dtype) if lenient else c.cast(dtype)


def _flag(c: Column, lenient: bool) -> Column:
    """0/1 flag landed as number or text to boolean: 0 false, other values true."""
    return outcome_bool(_typed(c, "bigint", lenient))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows in which every key column is non-null; repeats stay."""
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; nulls compare equal."""
    return df.distinct()


def count_copies(df: DataFrame, columns: Sequence[str], name: str = "copies") -> DataFrame:
    """One row per distinct combination of ``columns`` with its number of copies.

    Aggregated map-side first, so a file repeated many times costs one
    partial row per task rather than a shuffle of every copy.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep exactly one row per ``keys``: the first in ``order``.

    A ``row_number() = 1`` filter lets Spark cut each key to its first row
    inside every task before the shuffle (window group limit), so repeated
    landings of an id cost little network traffic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def user_columns(lenient: bool = False) -> list[Column]:
    """The cleaned columns of a landed user row."""
    return [
        _typed(F.col("user_id"), "bigint", lenient).alias("user_id"),
        trim_spaces(F.col("display_name")).alias("display_name"),
        normalize_text(F.col("email")).alias("email"),
        trim_spaces(F.col("region")).alias("region"),
        trim_spaces(F.col("department")).alias("department"),
        _flag(F.col("is_owner"), lenient).alias("is_owner"),
    ]


def clean_users(learners: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver users: ids required, text trimmed, email lower-cased, owner flag typed.

    Whole-row distinct afterwards: a learner whose rows still differ (another
    department, a region in other case) keeps one row per variant.
    """
    rows = drop_null_keys(learners, ["user_id"]).select(*user_columns(lenient))
    if lenient:
        rows = drop_null_keys(rows, ["user_id"])
    return distinct_rows(rows)


def clean_questions(question_bank: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver questions: ids required, domain trimmed and lower-cased, text kept."""
    rows = drop_null_keys(question_bank, ["question_id"]).select(
        _typed(F.col("question_id"), "bigint", lenient).alias("question_id"),
        normalize_text(F.col("domain")).alias("domain"),
        F.col("question"),
    )
    if lenient:
        rows = drop_null_keys(rows, ["question_id"])
    return distinct_rows(rows)


ATTEMPT_KEYS = ["attempt_id", "user_id", "question_id"]


def clean_attempts(attempt_log: DataFrame, lenient: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Silver answers: three ids required, outcome typed, earliest landing per id.

    The earliest ``answered_at`` wins and a null time counts as earliest, so a
    re-synced copy an hour later never replaces its original. Remaining ties
    go to the smallest (user, session, mode, question, outcome), nulls first.
    Columns named in ``carry`` are kept too; they decide between rows that are
    otherwise equal.
    """
    rows = drop_null_keys(attempt_log, ATTEMPT_KEYS).select(
        _typed(F.col("attempt_id"), "bigint", lenient).alias("attempt_id"),
        _typed(F.col("user_id"), "bigint", lenient).alias("user_id"),
        F.col("session_id"),
        F.col("mode"),
        _typed(F.col("question_id"), "bigint", lenient).alias("question_id"),
        _flag(F.col("is_correct"), lenient).alias("is_correct"),
        _typed(F.col("answered_at"), "timestamp", lenient).alias("answered_at"),
        *carry,
    )
    if lenient:
        rows = drop_null_keys(rows, ATTEMPT_KEYS)
    order = [F.col(c).asc_nulls_first() for c in
             ["answered_at", "user_id", "session_id", "mode", "question_id", "is_correct", *carry]]
    return keep_first(rows, ["attempt_id"], order)


def reconcile_attempts(attempt_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Per landed file: its rows, and how many of them met which fate on the way to the fact table.

    Only the kept row of each answer id is shuffled and looked up in the cleaned
    ``questions``; repeated rows are the rest of a file's rows with all keys.
    """
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in ATTEMPT_KEYS])
    landed = attempt_log.groupBy("source_file").agg(F.count("*").alias("landed"), F.count_if(~keyed).alias("missing_key"))
    known = questions.select("question_id").distinct().withColumn("known", F.lit(True))
    kept = (clean_attempts(attempt_log, carry=["source_file"]).join(known, "question_id", "left")
            .groupBy("source_file").agg(F.count("*").alias("kept"), F.count("known").alias("loaded")))
    counts = landed.join(kept, "source_file", "left").na.fill(0, ["kept", "loaded"])
    return counts.select("source_file", "landed", "missing_key",
                         (F.col("landed") - F.col("missing_key") - F.col("kept")).alias("repeated"),
                         (F.col("kept") - F.col("loaded")).alias("unknown_question"), "loaded")


def first_landing(attempt_log: DataFrame) -> DataFrame:
    """The first landing of each answer id, all landed columns, with its file.

    Earliest time first (null earliest), then the smallest file path, then the
    smallest remaining columns, nulls first.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ["answered_at", "source_file", "user_id", "session_id", "mode", "question_id",
              "is_correct", "client"]]
    return keep_first(drop_null_keys(attempt_log, ["attempt_id"]), ["attempt_id"], order)


def clean_access_control(access_rules: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver access rules, the seed of the reader policy table.

    Principal trimmed and lower-cased; region trimmed with case kept (so
    ``all`` is not ``ALL``); PII flag typed; whole-row distinct.
    """
    rows = drop_null_keys(access_rules, ["principal_email"]).select(
        normalize_text(F.col("principal_email")).alias("principal_email"),
        trim_spaces(F.col("allowed_region")).alias("allowed_region"),
        _flag(F.col("pii_access"), lenient).alias("pii_access"),
    )
    return distinct_rows(rows)


APP_BANK_COLUMNS = ["question_id", "domain", "question", "options_json", "answer",
                    "explanation", "concept"]


def app_question_bank(question_bank: DataFrame) -> DataFrame:
    """The quiz app's bank: ids and answer key typed, nothing trimmed or removed."""
    return question_bank.select(
        F.col("question_id").cast("bigint").alias("question_id"),
        "domain", "question", "options_json",
        F.col("answer").cast("int").alias("answer"),
        "explanation", "concept",
    )
