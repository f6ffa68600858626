"""Quiz jobs for every session at once, and the live-answer quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.functions import quiz as qf
from quizlake.operators import clean, quality, quiz
from quizlake.plans import defaults as D
from quizlake.plans.reference_sql import lit, pct, with_ctes
from quizlake.sources.inputs import Inputs


def _graded(inp: Inputs) -> DataFrame:
    return quiz.grade_answers(inp("quiz_responses"), clean.app_question_bank(inp("question_bank")))


GRADED_CTE = """graded AS (
  SELECT r.session_id, r.position, r.question_id, r.chosen,
         CASE WHEN r.chosen = b.answer THEN 1 ELSE 0 END AS is_correct, b.domain,
         CASE WHEN b.answer >= 0 THEN chr(CAST(65 + b.answer AS INTEGER)) END AS correct_letter,
         b.explanation, b.concept
  FROM quiz_responses r JOIN question_bank b ON r.question_id = b.question_id)"""


def draw_quiz(spark: SparkSession, data_dir: str, n: int = D.QUIZ_SIZE,
              seed: int = D.QUIZ_SEED) -> DataFrame:
    """A quiz round per session: up to n distinct bank questions, repeatable under a seed."""
    inp = Inputs(spark, data_dir)
    return quiz.draw_quiz(inp("quiz_sessions", ["session_id"]), inp("question_bank", ["question_id"]),
                          n, seed)


def grade_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen answers graded against the key, with domain, letter, explanation, concept."""
    return _graded(Inputs(spark, data_dir))


GRADE_ANSWERS_SQL = with_ctes([GRADED_CTE], "SELECT * FROM graded")


def session_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, total and whole percent per graded round."""
    return quiz.session_score(_graded(Inputs(spark, data_dir)))


SESSION_SCORE_SQL = with_ctes([GRADED_CTE], """
SELECT session_id, correct, total, CAST(round_even(100.0 * correct / total, 0) AS INTEGER) AS pct
FROM (SELECT session_id, CAST(sum(is_correct) AS BIGINT) AS correct, count(*) AS total
      FROM graded GROUP BY session_id) g""")


def session_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and total per graded round and domain."""
    return quiz.session_domains(_graded(Inputs(spark, data_dir)))


SESSION_DOMAINS_SQL = with_ctes([GRADED_CTE], """
SELECT session_id, domain, CAST(sum(is_correct) AS BIGINT) AS correct, count(*) AS total
FROM graded GROUP BY session_id, domain""")


def parse_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's option list decoded from its JSON text."""
    bank = (Inputs(spark, data_dir)("question_bank", ["question_id", "options_json"])
            .where(F.col("question_id").isNotNull()).distinct())
    options = qf.parse_options(F.col("options_json"))
    return bank.select("question_id", "options_json", options.alias("options"),
                       qf.option_count(options).alias("n_options"))


_DUCK_OPTIONS = ("CASE WHEN json_valid(options_json) AND json_type(options_json) = 'ARRAY' "
                 "THEN from_json(options_json, '[\"VARCHAR\"]') END")

PARSE_OPTIONS_SQL = f"""
SELECT question_id, options_json, {_DUCK_OPTIONS} AS options,
       CAST(len({_DUCK_OPTIONS}) AS INTEGER) AS n_options
FROM (SELECT DISTINCT question_id, options_json FROM question_bank WHERE question_id IS NOT NULL) b"""


def label_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options labelled A., B., ...; the answer index mapped to its letter and back."""
    bank = (Inputs(spark, data_dir)("question_bank", ["question_id", "options_json", "answer"])
            .where(F.col("question_id").isNotNull()).distinct())
    options = qf.parse_options(F.col("options_json"))
    labeled = bank.select("question_id", "options_json", "answer",
                          qf.label_options(options).alias("labeled"),
                          qf.answer_letter(F.col("answer"), options).alias("answer_letter"))
    return labeled.withColumn("answer_index",
                              qf.index_of_letter(F.col("labeled"), F.col("answer_letter")))


LABEL_OPTIONS_SQL = f"""
SELECT question_id, options_json, answer,
       list_transform(opts, lambda x, i: chr(CAST(64 + i AS INTEGER)) || '. ' || x) AS labeled,
       CASE WHEN answer >= 0 AND answer < len(opts) THEN chr(CAST(65 + answer AS INTEGER)) END
         AS answer_letter,
       CASE WHEN answer >= 0 AND answer < len(opts) THEN answer END AS answer_index
FROM (SELECT *, {_DUCK_OPTIONS} AS opts
      FROM (SELECT DISTINCT question_id, options_json, answer FROM question_bank
            WHERE question_id IS NOT NULL) d) b"""


def append_attempts(spark: SparkSession, data_dir: str, now: str = D.SAVE_TIME) -> DataFrame:
    """Graded answers not saved before, as live attempts with ids derived from the answer."""
    inp = Inputs(spark, data_dir)
    return quiz.attempts_to_save(_graded(inp), inp("quiz_sessions"), inp("app_answers", ["attempt_id"]),
                                 now)


APPEND_ATTEMPTS_SQL = with_ctes([GRADED_CTE], f"""
SELECT * FROM (
  SELECT g.session_id || '/' || CAST(g.question_id AS VARCHAR) AS attempt_id, s.principal,
         g.session_id, 'app' AS mode, g.question_id, min(g.domain) AS domain,
         CAST(max(g.is_correct) AS INTEGER) AS is_correct,
         CAST(TIMESTAMPTZ {lit(D.SAVE_TIME + '+00')} AS TIMESTAMPTZ) AS answered_at
  FROM graded g JOIN quiz_sessions s ON g.session_id = s.session_id
  GROUP BY g.session_id, g.question_id, s.principal) c
WHERE attempt_id NOT IN (SELECT attempt_id FROM app_answers)""")


def stamp_rows(spark: SparkSession, data_dir: str, writer: str = D.SAVE_WRITER,
               now: str = D.SAVE_TIME) -> DataFrame:
    """Responses stamped with the writer, the save time and a fresh UUID each."""
    return quiz.stamp_rows(Inputs(spark, data_dir)("quiz_responses"), writer, now)


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live answers passing the three quality rules, columns unchanged."""
    return quality.expect_or_drop(Inputs(spark, data_dir)("app_answers"))


GATE_SQL = """
SELECT * FROM app_answers
WHERE coalesce(is_correct IN (0, 1), false) AND question_id IS NOT NULL AND answered_at IS NOT NULL"""


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live answers failing each quality rule, and the rows kept."""
    return quality.quality_rule_counts(Inputs(spark, data_dir)("app_answers"))


QUALITY_RULE_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(is_correct IN (0, 1), false)) AS valid_is_correct,
         count(*) FILTER (WHERE question_id IS NULL) AS valid_question_id,
         count(*) FILTER (WHERE answered_at IS NULL) AS valid_answered_at,
         count(*) FILTER (WHERE coalesce(is_correct IN (0, 1), false) AND question_id IS NOT NULL
                          AND answered_at IS NOT NULL) AS kept
  FROM app_answers)
SELECT 'valid_is_correct' AS rule, valid_is_correct AS failed, kept FROM c
UNION ALL SELECT 'valid_question_id', valid_question_id, kept FROM c
UNION ALL SELECT 'valid_answered_at', valid_answered_at, kept FROM c"""


def session_completion(spark: SparkSession, data_dir: str, size: int = D.QUIZ_SIZE) -> DataFrame:
    """The share of drawn quiz rounds answered to the end, per week."""
    inp = Inputs(spark, data_dir)
    return quiz.session_completion(inp("quiz_sessions"), inp("quiz_responses"), size)


SESSION_COMPLETION_SQL = f"""
SELECT CAST(date_trunc('week', started_at) AS DATE) AS week_start, count(*) AS rounds, count(full_round) AS completed,
       {pct('count(full_round)', 'count(*)')} AS completion_pct
FROM quiz_sessions LEFT JOIN (
  SELECT session_id, true AS full_round FROM quiz_responses
  WHERE chosen IS NOT NULL AND position BETWEEN 1 AND {D.QUIZ_SIZE}
  GROUP BY session_id HAVING count(DISTINCT position) = {D.QUIZ_SIZE}) USING (session_id)
GROUP BY week_start"""
