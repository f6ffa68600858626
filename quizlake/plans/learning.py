"""Jobs on learners over time, exams, answer options and the release of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import clean, learning
from quizlake.plans.reference_sql import CLEAN_ATTEMPTS_CTE, pct, with_ctes
from quizlake.session import cut_lineage
from quizlake.sources.catalog import Lakehouse
from quizlake.sources.inputs import Inputs


def learner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's successive versions across the user snapshots."""
    return learning.learner_versions(Inputs(spark, data_dir)("learners"))


LEARNER_HISTORY_SQL = """
WITH cleaned AS (
  SELECT user_id, source_file, trim(display_name) AS display_name, lower(trim(email)) AS email, trim(region) AS region,
         trim(department) AS department, is_owner <> 0 AS is_owner FROM learners WHERE user_id IS NOT NULL),
states AS (
  SELECT *, hash(display_name, email, region, department, is_owner) AS state FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY user_id, source_file ORDER BY display_name NULLS FIRST, email NULLS FIRST,
    region NULLS FIRST, department NULLS FIRST, is_owner NULLS FIRST) = 1),
changed AS (SELECT * FROM states QUALIFY lag(state) OVER (PARTITION BY user_id ORDER BY source_file) IS DISTINCT FROM state)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, display_name, email, region, department, is_owner,
       source_file AS first_file, lead(source_file) OVER w AS next_file
FROM changed WINDOW w AS (PARTITION BY user_id ORDER BY source_file)"""


def exam_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam accuracy by the learner's practice accuracy before each exam."""
    return learning.exam_readiness(clean.clean_attempts(Inputs(spark, data_dir)("attempt_log")))


EXAM_READINESS_SQL = with_ctes([CLEAN_ATTEMPTS_CTE, """answers AS (
  SELECT *, lower(trim(mode)) AS kind FROM clean_attempts WHERE is_correct IS NOT NULL AND answered_at IS NOT NULL)""", """exams AS (
  SELECT user_id, session_id, min(answered_at) AS start, count(*) AS answers, count(*) FILTER (is_correct) AS correct
  FROM answers WHERE kind = 'exam' GROUP BY user_id, session_id)""", """prepared AS (
  SELECT e.user_id, e.session_id, any_value(e.answers) AS answers, any_value(e.correct) AS correct,
         count(p.attempt_id) AS m, count(*) FILTER (p.is_correct) AS p
  FROM exams e LEFT JOIN answers p ON p.user_id = e.user_id AND p.kind = 'practice' AND p.answered_at < e.start
  GROUP BY e.user_id, e.session_id)"""], f"""
SELECT CASE WHEN m > 0 THEN CAST(least(10 * (10 * p // m), 90) AS INTEGER) END AS practice_band, count(*) AS exams,
       CAST(sum(answers) AS BIGINT) AS answers, CAST(sum(correct) AS BIGINT) AS correct,
       {pct('CAST(sum(correct) AS BIGINT)', 'CAST(sum(answers) AS BIGINT)')} AS accuracy_pct
FROM prepared GROUP BY 1""")


def option_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each answer option is chosen, and how well its choosers do elsewhere."""
    inp = Inputs(spark, data_dir)
    return learning.option_analysis(inp("quiz_responses"), inp("question_bank"))


_OPTIONS = """CASE WHEN json_valid(options_json) AND json_type(options_json) = 'ARRAY'
  THEN from_json(options_json, '["VARCHAR"]') END"""
OPTION_ANALYSIS_SQL = f"""
WITH keys AS (SELECT DISTINCT question_id, answer FROM question_bank WHERE answer IS NOT NULL),
rows AS (
  SELECT r.*, k.answer IS NOT NULL AS correct FROM quiz_responses r
  LEFT JOIN keys k ON k.question_id = r.question_id AND k.answer = r.chosen
  WHERE r.question_id IN (SELECT question_id FROM question_bank WHERE question_id IS NOT NULL)),
judged AS (
  SELECT a.question_id, a.chosen, (SELECT count(*) FROM rows b WHERE b.session_id = a.session_id AND b.position <> a.position) AS n,
         (SELECT count(*) FROM rows b WHERE b.session_id = a.session_id AND b.position <> a.position AND b.correct) AS c FROM rows a),
options AS (
  SELECT DISTINCT question_id, CAST(unnest(range(len({_OPTIONS}))) AS INTEGER) AS option
  FROM question_bank WHERE question_id IN (SELECT question_id FROM rows)
  UNION SELECT question_id, chosen FROM rows),
counted AS (
  SELECT o.question_id, o.option, count(j.question_id) AS chosen, CAST(coalesce(sum(j.n), 0) AS BIGINT) AS others,
         CAST(coalesce(sum(j.c), 0) AS BIGINT) AS others_correct
  FROM options o LEFT JOIN judged j ON j.question_id = o.question_id AND j.chosen IS NOT DISTINCT FROM o.option GROUP BY ALL)
SELECT question_id, option, EXISTS (SELECT 1 FROM keys k WHERE k.question_id = c.question_id AND k.answer = c.option) AS is_key,
       chosen, others, others_correct, {pct('others_correct', 'others')} AS others_pct FROM counted c"""


def release_questions(lh: Lakehouse, bank: DataFrame) -> DataFrame:
    """Write the questions that the quiz may draw to ``questions_released``, all other rows to ``questions_quarantine``.

    A released question has one row, its smallest sound one. A quarantined row has a reason: its question's
    verdict, or ``unsound`` if only the row is at fault. Returns the verdicts.
    """
    checked = learning.checked_questions(bank)
    verdicts = cut_lineage(learning.question_verdicts(checked))
    rows = checked.join(verdicts.select(F.col("question_id").alias("judged"), "verdict"), F.col("question_id").eqNullSafe(F.col("judged")))
    names = bank.columns
    released = rows.where("verdict = 'released' AND sound").groupBy("question_id").agg(F.min(F.struct(*names)).alias("row"))
    lh.replace(released.select("row.*"), "questions_released")
    reason = F.when(F.col("verdict") == "released", "unsound").otherwise(F.col("verdict"))
    lh.replace(rows.where("verdict != 'released' OR NOT sound").select(*names, reason.alias("reason")), "questions_quarantine")
    return verdicts


def question_bank_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every question, release the usable ones once each and quarantine the rest."""
    return release_questions(Lakehouse.for_run(spark, "release"), Inputs(spark, data_dir)("question_bank"))


QUESTION_BANK_RELEASE_SQL = f"""
WITH checked AS (
  SELECT *, {_OPTIONS} AS options FROM question_bank),
sound AS (SELECT *, coalesce(question_id IS NOT NULL AND question IS NOT NULL AND answer >= 0 AND answer < len(options), false) AS ok FROM checked)
SELECT question_id, CASE WHEN question_id IS NULL THEN 'missing_id' WHEN count(*) FILTER (ok) = 0 THEN 'broken'
         WHEN count(DISTINCT {{'q': question, 'o': options, 'a': answer}}) FILTER (ok) > 1 THEN 'conflicting' ELSE 'released' END AS verdict,
       count(*) AS rows, count(*) FILTER (ok) AS sound_rows
FROM sound GROUP BY question_id"""


def answer_forecast(spark: SparkSession, data_dir: str, cut: str = "2026-10-01 00:00:00") -> DataFrame:
    """How likely each answer from ``cut`` (UTC) on is correct, judged by the answers before."""
    answers = clean.clean_attempts(Inputs(spark, data_dir)("attempt_log"))
    return learning.forecast(cut_lineage(answers.where("is_correct IS NOT NULL AND answered_at IS NOT NULL")), cut)
