"""Quiz rounds for every session at once: draw, grade, score and save.

The drawing step never pairs sessions with the whole bank. Each question of
the deduplicated bank gets a dense index 0..B-1 (a range-sorted, checkpointed
numbering). Every session then picks k = min(n, B) distinct indices with
Floyd's sampling algorithm, run as a JVM-side ``aggregate`` over k seeded
hashes, and orders them by another seeded hash: a uniform k-subset in uniform
random order, repeatable under the seed. The indices are joined back to
question ids with an equi-join. Work is O(sessions x k), with no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.metrics import pct_half_even_whole, pct_half_up_1dp
from quizlake.functions.quiz import derived_attempt_id, fresh_uuid, letter
from quizlake.operators.ranking import with_position


def index_bank(question_bank: DataFrame) -> DataFrame:
    """Distinct non-null question ids with a dense 0-based ``idx``."""
    ids = question_bank.where(F.col("question_id").isNotNull()).select("question_id").distinct()
    return (with_position(ids, [F.col("question_id").asc()], "_pos")
            .select("question_id", (F.col("_pos") - 1).cast("bigint").alias("idx")))


def _floyd_sample(session: str, bank_size: int, k: int, seed: int):
    """Column: array of k distinct indices in [0, bank_size), uniformly chosen."""
    start, stop = bank_size - k, bank_size - 1
    pick = f"pmod(xxhash64({int(seed)}, {session}, 'draw', j), j + 1)"
    return F.expr(
        f"aggregate(sequence(CAST({start} AS BIGINT), CAST({stop} AS BIGINT)), "
        f"CAST(array() AS ARRAY<BIGINT>), "
        f"(acc, j) -> IF(array_contains(acc, {pick}), array_append(acc, j), "
        f"array_append(acc, {pick})))")


def draw_quiz(sessions: DataFrame, question_bank: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Up to ``n`` distinct bank questions per session, uniform without replacement."""
    indexed = index_bank(question_bank)
    bank_size = indexed.count()
    k = min(int(n), bank_size)
    spark = sessions.sparkSession
    if k <= 0:
        return spark.createDataFrame([], "session_id string, position int, question_id bigint")
    picks = sessions.select("session_id", _floyd_sample("session_id", bank_size, k, seed).alias("_s"))
    order_key = f"xxhash64({int(seed)}, session_id, 'order', x)"
    ordered = picks.select(
        "session_id",
        F.expr(f"transform(array_sort(transform(_s, x -> named_struct('h', {order_key}, 'x', x))),"
               f" e -> e.x)").alias("_s"))
    drawn = ordered.select("session_id", F.posexplode("_s").alias("_p", "idx"))
    return (drawn.join(indexed, "idx")
            .select("session_id", (F.col("_p") + 1).cast("int").alias("position"), "question_id"))


def grade_answers(responses: DataFrame, bank: DataFrame) -> DataFrame:
    """Chosen answers graded against every bank row of their question.

    1 when the chosen index equals the key, else 0 (also when unanswered);
    adds the domain as stored, the correct letter, explanation and concept.
    """
    return (responses.join(bank.select("question_id", "answer", "domain", "explanation", "concept"),
                           "question_id")
            .select("session_id", "position", "question_id", "chosen",
                    F.when(F.col("chosen") == F.col("answer"), 1).otherwise(0).alias("is_correct"),
                    "domain",
                    letter(F.col("answer")).alias("correct_letter"),
                    "explanation", "concept"))


def session_score(graded: DataFrame) -> DataFrame:
    """Correct, total and whole percent (half to even) per graded round."""
    return (graded.groupBy("session_id")
            .agg(F.sum("is_correct").cast("bigint").alias("correct"),
                 F.count(F.lit(1)).alias("total"))
            .select("session_id", "correct", "total",
                    pct_half_even_whole("correct", "total").alias("pct")))


def session_domains(graded: DataFrame) -> DataFrame:
    """Correct and total per graded round and domain (domain as stored)."""
    return (graded.groupBy("session_id", "domain")
            .agg(F.sum("is_correct").cast("bigint").alias("correct"),
                 F.count(F.lit(1)).alias("total")))


def attempts_to_save(graded: DataFrame, sessions: DataFrame, saved_ids: DataFrame,
                     now: dt.datetime) -> DataFrame:
    """Live attempt rows for graded answers not saved before.

    One row per (session, question) with an id derived from the pair, so a
    retried save of the same round yields nothing new (anti-join on ids).
    """
    per_answer = (graded.groupBy("session_id", "question_id")
                  .agg(F.max("is_correct").alias("is_correct"), F.min("domain").alias("domain")))
    return (per_answer.join(sessions.select("session_id", "principal"), "session_id")
            .select(derived_attempt_id(F.col("session_id"), F.col("question_id")).alias("attempt_id"),
                    "principal", "session_id", F.lit("app").alias("mode"), "question_id",
                    "domain", F.col("is_correct").cast("int").alias("is_correct"),
                    F.lit(now).cast("timestamp").alias("answered_at"))
            .join(saved_ids.select("attempt_id"), "attempt_id", "left_anti")
            .select("attempt_id", "principal", "session_id", "mode", "question_id", "domain",
                    "is_correct", "answered_at"))


def stamp_rows(rows: DataFrame, writer: str, now: dt.datetime) -> DataFrame:
    """Stamp rows with the writer, the save time and a fresh random UUID each."""
    return rows.select("session_id", "position", fresh_uuid().alias("attempt_id"),
                       F.lit(writer).alias("saved_by"),
                       F.lit(now).cast("timestamp").alias("saved_at"))


def session_completion(sessions: DataFrame, responses: DataFrame, size: int) -> DataFrame:
    """Per week (from Monday, UTC): drawn rounds, and those with an answer at all ``size`` positions."""
    finished = (responses.where(F.col("chosen").isNotNull() & F.col("position").between(1, size))
                .groupBy("session_id").agg(F.count_distinct("position").alias("answered"))
                .where(F.col("answered") == size))
    return (sessions.join(finished, "session_id", "left")
            .groupBy(F.date_trunc("week", "started_at").cast("date").alias("week_start"))
            .agg(F.count("*").alias("rounds"), F.count("answered").alias("completed"))
            .withColumn("completion_pct", pct_half_up_1dp("completed", "rounds")))
