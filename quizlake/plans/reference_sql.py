"""Shared building blocks of the reference SQL that states what the jobs return.

Each job module keeps its own reference query as a top-level ``*_SQL``
constant beside the job. The queries are plain SQL over the input tables
registered as views under their own names (``learners``, ``attempt_log``...)
and are run by the test-suite on an independent engine (DuckDB) to check
the Spark jobs row for row. They are tests, not part of any job.
"""

from __future__ import annotations


def pct(c: str, n: str) -> str:
    """``100 c / n`` half up to one decimal with integer arithmetic; null when ``n`` is 0."""
    return (f"CASE WHEN {n} > 0 AND {c} IS NOT NULL "
            f"THEN CAST((2000 * {c} + {n}) // (2 * {n}) AS DOUBLE) / 10 END")


def lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


CLEAN_USERS_CTE = """clean_users AS (
  SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id, trim(display_name) AS display_name,
         lower(trim(email)) AS email, trim(region) AS region, trim(department) AS department,
         (is_owner <> 0) AS is_owner
  FROM learners WHERE user_id IS NOT NULL)"""

CLEAN_QUESTIONS_CTE = """clean_questions AS (
  SELECT DISTINCT CAST(question_id AS BIGINT) AS question_id, lower(trim(domain)) AS domain, question
  FROM question_bank WHERE question_id IS NOT NULL)"""

CLEAN_ATTEMPTS_CTE = """clean_attempts AS (
  SELECT attempt_id, user_id, session_id, mode, question_id, is_correct, answered_at FROM (
    SELECT attempt_id, user_id, session_id, mode, question_id, (is_correct <> 0) AS is_correct,
           answered_at,
           row_number() OVER (PARTITION BY attempt_id ORDER BY answered_at ASC NULLS FIRST,
             user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, mode ASC NULLS FIRST,
             question_id ASC NULLS FIRST, (is_correct <> 0) ASC NULLS FIRST) AS rn
    FROM attempt_log
    WHERE attempt_id IS NOT NULL AND user_id IS NOT NULL AND question_id IS NOT NULL) t
  WHERE rn = 1)"""

FACT_CTE = """fact AS (
  SELECT a.attempt_id, a.user_id, a.question_id, q.domain, a.is_correct, a.mode, a.session_id,
         a.answered_at
  FROM clean_attempts a JOIN clean_questions q ON a.question_id = q.question_id)"""

ALL_ATTEMPTS_CTE = """all_attempts AS (
  SELECT 'seed' AS source, CAST(user_id AS VARCHAR) AS actor, question_id, domain, is_correct,
         mode, answered_at FROM fact
  UNION ALL
  SELECT 'app' AS source, principal AS actor, question_id, domain, (is_correct <> 0) AS is_correct,
         mode, answered_at FROM app_answers)"""

POLICY_CTE = """policy AS (
  SELECT DISTINCT lower(trim(principal_email)) AS principal, trim(allowed_region) AS allowed_region,
         (pii_access <> 0) AS pii_access
  FROM access_rules WHERE principal_email IS NOT NULL)"""

GATED_CTE = """gated AS (
  SELECT * FROM app_answers
  WHERE coalesce(is_correct IN (0, 1), false) AND question_id IS NOT NULL
    AND answered_at IS NOT NULL)"""

USER_DOMAIN_CTE = f"""user_domain AS (
  SELECT user_id, domain, count(*) AS attempts,
         CAST(sum(CAST(is_correct AS INTEGER)) AS BIGINT) AS correct
  FROM fact GROUP BY user_id, domain)"""

HISTORY = [CLEAN_ATTEMPTS_CTE, CLEAN_QUESTIONS_CTE, FACT_CTE]
ANSWERS = HISTORY + [ALL_ATTEMPTS_CTE]


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reader_ctes(reader: str) -> list[str]:
    """Policy rows of one reader, its PII flag and the users it may see."""
    return [POLICY_CTE,
            f"reader_policy AS (SELECT * FROM policy WHERE principal = {lit(reader)})",
            """reader_pii AS (
  SELECT coalesce(bool_or(coalesce(pii_access, false)), false) AS clear FROM reader_policy)""",
            """visible_users AS (
  SELECT * FROM clean_users u WHERE EXISTS (
    SELECT 1 FROM reader_policy p WHERE p.allowed_region = 'ALL' OR p.allowed_region = u.region))"""]


def redact(expr: str) -> str:
    """The email redaction in SQL: '***@' plus the second '@'-separated piece."""
    return f"CASE WHEN strpos({expr}, '@') > 0 THEN '***@' || split_part({expr}, '@', 2) END"


def tagged(catalog: str, schema: str, table: str, column: str, tag: str) -> str:
    """SQL condition: the column carries the tag in the tag table."""
    return (f"EXISTS (SELECT 1 FROM column_tags WHERE catalog_name = {lit(catalog)} "
            f"AND schema_name = {lit(schema)} AND table_name = {lit(table)} "
            f"AND column_name = {lit(column)} AND tag_name = {lit(tag)})")
