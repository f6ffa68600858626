"""Read-only jobs over the landed tables: cleaning, model and accuracy reports.

Every job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected. Each keeps its reference SQL
(``*_SQL``) beside it, the statement of what the job returns used by the
tests on an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.functions.metrics import outcome_bool, outcome_int
from quizlake.functions.text import normalize_text, redact_email
from quizlake.operators import accuracy as acc
from quizlake.operators import clean, model
from quizlake.plans import defaults as D
from quizlake.plans.reference_sql import (ANSWERS, CLEAN_QUESTIONS_CTE,
                                          CLEAN_USERS_CTE, HISTORY, USER_DOMAIN_CTE, pct,
                                          with_ctes)
from quizlake.sources.inputs import Inputs

# ----------------------------------------------------------- shared inputs


def cleaned_users(inp: Inputs) -> DataFrame:
    return clean.clean_users(inp("learners"))


def cleaned_questions(inp: Inputs) -> DataFrame:
    return clean.clean_questions(inp("question_bank"))


def history_facts(inp: Inputs) -> DataFrame:
    """The answer fact table derived from the landed history."""
    return model.fact_attempt(clean.clean_attempts(inp("attempt_log")), cleaned_questions(inp))


def answer_union(inp: Inputs) -> DataFrame:
    """History plus every live answer, labelled by source."""
    return model.all_attempts(history_facts(inp), inp("app_answers"))


# ----------------------------------------------------------------- cleaning

def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users: null ids dropped, text trimmed, email lower-cased, whole-row distinct."""
    return cleaned_users(Inputs(spark, data_dir))


CLEAN_USERS_SQL = with_ctes([CLEAN_USERS_CTE], "SELECT * FROM clean_users")


def clean_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver questions: null ids dropped, domain normalised, text kept, whole-row distinct."""
    return cleaned_questions(Inputs(spark, data_dir))


CLEAN_QUESTIONS_SQL = with_ctes([CLEAN_QUESTIONS_CTE], "SELECT * FROM clean_questions")


def clean_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver answers: three ids required, outcome typed, the earliest landing per id."""
    return clean.clean_attempts(Inputs(spark, data_dir)("attempt_log"))


CLEAN_ATTEMPTS_SQL = with_ctes(HISTORY[:1], "SELECT * FROM clean_attempts")


def clean_access_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver access rules, the seed of the reader policy table."""
    return clean.clean_access_control(Inputs(spark, data_dir)("access_rules"))


CLEAN_ACCESS_CONTROL_SQL = """
SELECT DISTINCT lower(trim(principal_email)) AS principal_email,
       trim(allowed_region) AS allowed_region, (pii_access <> 0) AS pii_access
FROM access_rules WHERE principal_email IS NOT NULL"""


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed answers with all three key columns present; nothing else changes."""
    return clean.drop_null_keys(Inputs(spark, data_dir)("attempt_log"), clean.ATTEMPT_KEYS)


DROP_NULL_KEYS_SQL = """
SELECT * FROM attempt_log
WHERE attempt_id IS NOT NULL AND user_id IS NOT NULL AND question_id IS NOT NULL"""


ANSWER_ROW_COLUMNS = ["attempt_id", "user_id", "session_id", "mode", "question_id", "is_correct",
                      "answered_at", "client"]


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed answers collapsed to distinct rows, with the number of copies of each."""
    return clean.count_copies(Inputs(spark, data_dir)("attempt_log"), ANSWER_ROW_COLUMNS)


DISTINCT_ROWS_SQL = f"""
SELECT {", ".join(ANSWER_ROW_COLUMNS)}, count(*) AS copies
FROM attempt_log GROUP BY ALL"""


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landing of each answer id, with the file it came from."""
    return clean.first_landing(Inputs(spark, data_dir)("attempt_log"))


KEEP_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY answered_at ASC NULLS FIRST,
    source_file ASC NULLS FIRST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST,
    mode ASC NULLS FIRST, question_id ASC NULLS FIRST, is_correct ASC NULLS FIRST,
    client ASC NULLS FIRST) AS rn
  FROM attempt_log WHERE attempt_id IS NOT NULL) t
WHERE rn = 1"""


def app_question_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quiz app's question bank: ids and key typed, nothing trimmed or removed."""
    return clean.app_question_bank(Inputs(spark, data_dir)("question_bank"))


APP_QUESTION_BANK_SQL = """
SELECT CAST(question_id AS BIGINT) AS question_id, domain, question, options_json,
       CAST(answer AS INTEGER) AS answer, explanation, concept
FROM question_bank"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question bank's app columns, as the quiz app reads them."""
    return Inputs(spark, data_dir)("question_bank", clean.APP_BANK_COLUMNS)


TABLE_SCAN_SQL = f"SELECT {', '.join(clean.APP_BANK_COLUMNS)} FROM question_bank"


def normalize_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw question domain normalises, with its row count."""
    bank = Inputs(spark, data_dir)("question_bank", ["domain"])
    return (bank.groupBy(F.col("domain").alias("raw_domain"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_domain", normalize_text(F.col("raw_domain")).alias("domain"), "rows"))


NORMALIZE_TEXT_SQL = """
SELECT domain AS raw_domain, lower(trim(domain)) AS domain, count(*) AS rows
FROM question_bank GROUP BY domain"""


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live integer outcomes cast to boolean and back, per distinct value."""
    live = Inputs(spark, data_dir)("app_answers", ["is_correct"])
    return (live.groupBy("is_correct").agg(F.count(F.lit(1)).alias("rows"))
            .select("is_correct", outcome_bool(F.col("is_correct")).alias("as_boolean"),
                    outcome_int(outcome_bool(F.col("is_correct"))).alias("as_int"), "rows"))


TYPED_CASTS_SQL = """
SELECT is_correct, (is_correct <> 0) AS as_boolean, CAST((is_correct <> 0) AS INTEGER) AS as_int,
       count(*) AS rows
FROM app_answers GROUP BY is_correct"""


def redact_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned email beside its redacted form."""
    emails = cleaned_users(Inputs(spark, data_dir)).select("email").distinct()
    return emails.select("email", redact_email(F.col("email")).alias("masked"))


REDACT_EMAIL_SQL = with_ctes([CLEAN_USERS_CTE], """
SELECT DISTINCT email,
       CASE WHEN strpos(email, '@') > 0 THEN '***@' || split_part(email, '@', 2) END AS masked
FROM clean_users""")


# ------------------------------------------------------------------- model

def fact_attempt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer fact rows: cleaned answers joined to cleaned questions."""
    return history_facts(Inputs(spark, data_dir))


FACT_ATTEMPT_SQL = with_ctes(HISTORY, "SELECT * FROM fact")


def all_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and raw live answers as one stream labelled by source."""
    return answer_union(Inputs(spark, data_dir))


ALL_ATTEMPTS_SQL = with_ctes(ANSWERS, "SELECT * FROM all_attempts")


def outcome_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain and integer outcome of history plus quality-gated live answers."""
    from quizlake.operators.quality import expect_or_drop
    inp = Inputs(spark, data_dir)
    return model.outcome_union(history_facts(inp), expect_or_drop(inp("app_answers")))


OUTCOME_UNION_SQL = with_ctes(HISTORY + ["""gated AS (
  SELECT * FROM app_answers WHERE coalesce(is_correct IN (0, 1), false)
    AND question_id IS NOT NULL AND answered_at IS NOT NULL)"""], """
SELECT domain, CAST(is_correct AS INTEGER) AS is_correct FROM fact
UNION ALL
SELECT domain, is_correct FROM gated""")


def fact_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live answers folded into the fact shape, principals linked to learners by email."""
    inp = Inputs(spark, data_dir)
    return model.fact_with_live(history_facts(inp), inp("app_answers"), cleaned_questions(inp),
                                cleaned_users(inp))


FACT_WITH_LIVE_SQL = with_ctes(HISTORY + [CLEAN_USERS_CTE], """
SELECT CAST(attempt_id AS VARCHAR) AS attempt_id, user_id, question_id, domain, is_correct, mode,
       session_id, answered_at FROM fact
UNION ALL
SELECT a.attempt_id, u.user_id, q.question_id, q.domain, (a.is_correct <> 0) AS is_correct,
       'app' AS mode, a.session_id, a.answered_at
FROM app_answers a
JOIN clean_questions q ON a.question_id = q.question_id
LEFT JOIN (SELECT DISTINCT email, user_id FROM clean_users) u ON u.email = lower(trim(a.principal))""")


# ------------------------------------------------------------------ reports

def accuracy_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy metric under both denominators, by answer mode, over history."""
    return acc.accuracy_by(history_facts(Inputs(spark, data_dir)), ["mode"])


ACCURACY_BY_SQL = with_ctes(HISTORY, f"""
SELECT mode, attempts, answered, correct, {pct('correct', 'attempts')} AS accuracy_all_pct,
       {pct('correct', 'answered')} AS accuracy_pct
FROM (SELECT mode, count(*) AS attempts, count(is_correct) AS answered,
             CAST(sum(CAST(is_correct AS INTEGER)) AS BIGINT) AS correct
      FROM fact GROUP BY mode) g""")


def percent_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each historical session as a percentage: 0.1 half up and whole half even."""
    return acc.session_percentages(history_facts(Inputs(spark, data_dir)))


PERCENT_ROUND_SQL = with_ctes(HISTORY, f"""
SELECT session_id, total, correct, {pct('correct', 'total')} AS pct_1dp,
       CAST(round_even(100.0 * correct / total, 0) AS INTEGER) AS pct_whole
FROM (SELECT session_id, count(*) AS total, count(*) FILTER (WHERE is_correct) AS correct
      FROM fact GROUP BY session_id) g""")


def user_domain_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each learner in each domain; missing outcomes count as wrong."""
    return acc.user_domain_accuracy(history_facts(Inputs(spark, data_dir)))


USER_DOMAIN_ACCURACY_SQL = with_ctes(HISTORY + [USER_DOMAIN_CTE], f"""
SELECT user_id, domain, attempts, correct, {pct('correct', 'attempts')} AS accuracy_pct
FROM user_domain""")


def domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learner-domain accuracy rolled up to domains, lowest first."""
    return acc.domain_rollup(acc.user_domain_accuracy(history_facts(Inputs(spark, data_dir))))


DOMAIN_ROLLUP_SQL = with_ctes(HISTORY + [USER_DOMAIN_CTE], f"""
SELECT domain, attempts, acc,
       CAST(row_number() OVER (ORDER BY acc ASC NULLS LAST, domain ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT domain, CAST(sum(attempts) AS BIGINT) AS attempts,
             {pct('CAST(sum(correct) AS BIGINT)', 'CAST(sum(attempts) AS BIGINT)')} AS acc
      FROM user_domain GROUP BY domain) g""")


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learner-domain accuracy rows in ascending accuracy with a repeatable position."""
    return acc.sorted_report(acc.user_domain_accuracy(history_facts(Inputs(spark, data_dir))))


SORTED_REPORT_SQL = with_ctes(HISTORY + [USER_DOMAIN_CTE], f"""
SELECT user_id, domain, attempts, accuracy_pct,
       CAST(row_number() OVER (ORDER BY accuracy_pct ASC NULLS FIRST, user_id ASC NULLS FIRST,
                               domain ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT user_id, domain, attempts, {pct('correct', 'attempts')} AS accuracy_pct
      FROM user_domain) g""")


DOMAIN_SUMMARY_BODY = f"""
SELECT domain, count(*) AS attempts, CAST(sum(CAST(is_correct AS INTEGER)) AS BIGINT) AS correct,
       {pct('CAST(sum(CAST(is_correct AS INTEGER)) AS BIGINT)', 'count(is_correct)')} AS accuracy_pct
FROM all_attempts GROUP BY domain"""


def domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by domain over history plus ungated live answers."""
    return acc.domain_summary(answer_union(Inputs(spark, data_dir)))


DOMAIN_SUMMARY_SQL = with_ctes(ANSWERS, DOMAIN_SUMMARY_BODY)


def domains_weakest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which domains have the lowest accuracy: the domain summary ranked from the weakest."""
    return acc.domains_weakest_first(acc.domain_summary(answer_union(Inputs(spark, data_dir))))


DOMAINS_WEAKEST_FIRST_SQL = with_ctes(ANSWERS + [f"summary AS ({DOMAIN_SUMMARY_BODY})"], """
SELECT *, CAST(row_number() OVER (ORDER BY accuracy_pct ASC NULLS LAST,
                                  domain ASC NULLS LAST) AS INTEGER) AS rank
FROM summary""")


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per source: both history and live answers reach the union."""
    return acc.source_counts(answer_union(Inputs(spark, data_dir)))


SOURCE_COUNTS_SQL = with_ctes(ANSWERS, "SELECT source, count(*) AS attempts FROM all_attempts GROUP BY source")


def source_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live app accuracy against historical accuracy."""
    return acc.source_accuracy(answer_union(Inputs(spark, data_dir)))


SOURCE_ACCURACY_SQL = with_ctes(ANSWERS, f"""
SELECT source, count(*) AS attempts, CAST(sum(CAST(is_correct AS INTEGER)) AS BIGINT) AS correct,
       {pct('CAST(sum(CAST(is_correct AS INTEGER)) AS BIGINT)', 'count(is_correct)')} AS accuracy_pct
FROM all_attempts GROUP BY source""")


HARD_QUESTIONS_BODY = f"""
SELECT a.question_id, a.domain, q.question, count(*) AS attempts,
       {pct('count(*) FILTER (WHERE a.is_correct)', 'count(a.is_correct)')} AS accuracy_pct
FROM all_attempts a JOIN clean_questions q ON a.question_id = q.question_id
GROUP BY a.question_id, a.domain, q.question"""


def hard_questions(spark: SparkSession, data_dir: str, min_attempts: int = D.MIN_ATTEMPTS) -> DataFrame:
    """Accuracy per question with its text, enough answers only, hardest first."""
    inp = Inputs(spark, data_dir)
    return acc.hard_questions(answer_union(inp), cleaned_questions(inp), min_attempts)


HARD_QUESTIONS_SQL = with_ctes(ANSWERS, f"""
SELECT *, CAST(row_number() OVER (ORDER BY accuracy_pct ASC NULLS LAST, question_id ASC NULLS FIRST,
                                  domain ASC NULLS FIRST, question ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({HARD_QUESTIONS_BODY}) g WHERE attempts >= {D.MIN_ATTEMPTS}""")


def questions_below(spark: SparkSession, data_dir: str, threshold: float = D.BELOW_THRESHOLD,
                    min_attempts: int = D.MIN_ATTEMPTS) -> DataFrame:
    """Which questions are under the accuracy threshold, with their text."""
    inp = Inputs(spark, data_dir)
    return acc.questions_below(
        acc.hard_questions_unranked(answer_union(inp), cleaned_questions(inp), min_attempts),
        threshold)


QUESTIONS_BELOW_SQL = with_ctes(ANSWERS, f"""
SELECT * FROM ({HARD_QUESTIONS_BODY}) g
WHERE attempts >= {D.MIN_ATTEMPTS} AND accuracy_pct < {D.BELOW_THRESHOLD}""")


def weakest_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actor's weakest domain at once."""
    return acc.weakest_domain(answer_union(Inputs(spark, data_dir)))


WEAKEST_DOMAIN_SQL = with_ctes(ANSWERS, f"""
SELECT actor, domain, attempts, accuracy_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY actor ORDER BY accuracy_pct, domain) AS rn FROM (
    SELECT actor, domain, count(*) AS attempts,
           {pct('count(*) FILTER (WHERE is_correct)', 'count(is_correct)')} AS accuracy_pct
    FROM all_attempts WHERE domain IS NOT NULL GROUP BY actor, domain) g
  WHERE accuracy_pct IS NOT NULL) r
WHERE rn = 1""")


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct actors per domain (HLL sketches) with exact answer counts."""
    return acc.approx_distinct_actors(answer_union(Inputs(spark, data_dir)))



def learner_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly accuracy of every learner and its change since the previous active week."""
    return acc.learner_progress(history_facts(Inputs(spark, data_dir)))


LEARNER_PROGRESS_SQL = with_ctes(HISTORY, f"""
SELECT user_id, week_start, attempts, correct, accuracy_pct,
       lag(accuracy_pct) OVER (PARTITION BY user_id ORDER BY week_start) AS previous_pct,
       round(accuracy_pct - lag(accuracy_pct) OVER (PARTITION BY user_id ORDER BY week_start), 1)
         AS change_pct
FROM (SELECT user_id, CAST(date_trunc('week', answered_at) AS DATE) AS week_start,
             count(*) AS attempts, count(*) FILTER (WHERE is_correct) AS correct,
             {pct('count(*) FILTER (WHERE is_correct)', 'count(is_correct)')} AS accuracy_pct
      FROM fact WHERE answered_at IS NOT NULL GROUP BY ALL) w""")


def item_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each question separates the strongest third of learners from the weakest."""
    return acc.item_discrimination(history_facts(Inputs(spark, data_dir)))


def answer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landed answer row, file by file."""
    inp = Inputs(spark, data_dir)
    return clean.reconcile_attempts(inp("attempt_log"), cleaned_questions(inp))


ANSWER_RECONCILIATION_SQL = with_ctes([CLEAN_QUESTIONS_CTE], """
SELECT source_file, count(*) AS landed, count(*) FILTER (fate = 'missing_key') AS missing_key,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'unknown_question') AS unknown_question, count(*) FILTER (fate = 'loaded') AS loaded
FROM (
  SELECT source_file, CASE
      WHEN attempt_id IS NULL OR user_id IS NULL OR question_id IS NULL THEN 'missing_key'
      WHEN row_number() OVER (
        PARTITION BY attempt_id, attempt_id IS NULL OR user_id IS NULL OR question_id IS NULL
        ORDER BY answered_at NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST, mode NULLS FIRST,
                 question_id NULLS FIRST, (is_correct <> 0) NULLS FIRST, source_file) > 1 THEN 'repeated'
      WHEN question_id NOT IN (SELECT question_id FROM clean_questions) THEN 'unknown_question'
      ELSE 'loaded' END AS fate
  FROM attempt_log) t
GROUP BY source_file""")


def review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questions each learner last answered wrongly, in history or in the app."""
    return acc.review_list(fact_with_live(spark, data_dir))


REVIEW_LIST_SQL = f"""
WITH answers AS (
  SELECT DISTINCT user_id, question_id, attempt_id, is_correct, answered_at FROM ({FACT_WITH_LIVE_SQL}) f
  WHERE user_id IS NOT NULL AND is_correct IS NOT NULL AND answered_at IS NOT NULL),
timed AS (SELECT *, max(answered_at) OVER (PARTITION BY user_id, question_id) AS latest FROM answers)
SELECT user_id, question_id, latest AS last_answered_at, count(DISTINCT attempt_id) AS answers,
       count(DISTINCT attempt_id) FILTER (NOT is_correct) AS wrong
FROM timed GROUP BY user_id, question_id, latest
HAVING bool_or(answered_at = latest AND NOT is_correct)"""
