"""Governed reads and policy reports, each for a reader passed as a parameter.

The policy table is the cleaned access rules with ``principal_email`` named
``principal``; it is re-read on every call, so an edit shows on the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quizlake.functions.text import redact_email
from quizlake.operators import accuracy as acc
from quizlake.operators import clean, governance as gov, model
from quizlake.plans import defaults as D
from quizlake.plans.reference_sql import (ANSWERS, CLEAN_USERS_CTE, HISTORY, POLICY_CTE, lit, pct,
                                          reader_ctes, redact, tagged, with_ctes)
from quizlake.plans.reports import answer_union, cleaned_users, history_facts
from quizlake.sources.inputs import Inputs


def policy(inp: Inputs) -> DataFrame:
    """The reader policy table, seeded from the cleaned access rules."""
    return gov.policy_table(clean.clean_access_control(inp("access_rules")))


def reader_policy(inp: Inputs, reader: str) -> DataFrame:
    return gov.reader_rows(policy(inp), reader)


def governed_users(inp: Inputs, reader: str, catalog: str = D.CATALOG,
                   schema: str = D.SCHEMA) -> DataFrame:
    """The user dimension as ``reader`` sees it."""
    return gov.governed_read(cleaned_users(inp), reader_policy(inp, reader), inp("column_tags"),
                             catalog, schema, "dim_user")


def _governed_sql(reader: str, catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> list[str]:
    """CTEs: cleaned users, the reader's policy and the governed user rows."""
    email_tagged = tagged(catalog, schema, "dim_user", "email", gov.EMAIL_TAG)
    return [CLEAN_USERS_CTE] + reader_ctes(reader) + [f"""governed_users AS (
  SELECT user_id, display_name,
         CASE WHEN (SELECT clear FROM reader_pii) OR NOT {email_tagged} THEN email
              ELSE {redact('email')} END AS email,
         region, department, is_owner
  FROM visible_users)"""]


# ------------------------------------------------------------ user reads

def mask_email(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER) -> DataFrame:
    """Cleaned user emails as ``reader`` sees them; no row filter."""
    inp = Inputs(spark, data_dir)
    return gov.mask_email(cleaned_users(inp), reader_policy(inp, reader)).select("user_id", "email")


MASK_EMAIL_SQL = with_ctes([CLEAN_USERS_CTE] + reader_ctes(D.MASKED_READER), f"""
SELECT user_id, CASE WHEN (SELECT clear FROM reader_pii) THEN email ELSE {redact('email')} END AS email
FROM clean_users""")


def row_filter(spark: SparkSession, data_dir: str, reader: str = D.READER) -> DataFrame:
    """Cleaned users whose region the reader's policy allows; no masking."""
    inp = Inputs(spark, data_dir)
    return gov.row_filter(cleaned_users(inp), reader_policy(inp, reader))


ROW_FILTER_SQL = with_ctes([CLEAN_USERS_CTE] + reader_ctes(D.READER), "SELECT * FROM visible_users")


def governed_read(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER,
                  catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> DataFrame:
    """The user dimension as a reader sees it: region filter, then tagged masks."""
    return governed_users(Inputs(spark, data_dir), reader, catalog, schema)


GOVERNED_READ_SQL = with_ctes(_governed_sql(D.MASKED_READER), "SELECT * FROM governed_users")


def mask_levels(spark: SparkSession, data_dir: str, reader: str = D.READER,
                level: str = D.MASK_LEVEL) -> DataFrame:
    """Visible users' emails at a chosen masking level."""
    inp = Inputs(spark, data_dir)
    return gov.mask_levels(cleaned_users(inp), reader_policy(inp, reader), level).select("user_id", "email")


MASK_LEVELS_SQL = with_ctes([CLEAN_USERS_CTE] + reader_ctes(D.READER),
                            f"SELECT user_id, {redact('email')} AS email FROM visible_users")


def multi_attribute_filter(spark: SparkSession, data_dir: str, reader: str = D.READER,
                           department: str = D.DEPARTMENT) -> DataFrame:
    """Users visible by region policy and, in addition, in one department."""
    inp = Inputs(spark, data_dir)
    return gov.multi_attribute_filter(cleaned_users(inp), reader_policy(inp, reader), department)


MULTI_ATTRIBUTE_FILTER_SQL = with_ctes(
    [CLEAN_USERS_CTE] + reader_ctes(D.READER),
    f"SELECT * FROM visible_users WHERE department = {lit(D.DEPARTMENT)}")


def multi_pii_masks(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER,
                    catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> DataFrame:
    """Landed learner rows with email and phone masked by their tags."""
    inp = Inputs(spark, data_dir)
    rows = inp("learners", ["user_id", "email", "phone"])
    return gov.multi_pii_masks(rows, reader_policy(inp, reader), inp("column_tags"), catalog,
                               schema, "bronze_users").select("user_id", "email", "phone")


_PHONE_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"
MULTI_PII_MASKS_SQL = with_ctes([CLEAN_USERS_CTE] + reader_ctes(D.MASKED_READER), f"""
SELECT user_id,
  CASE WHEN (SELECT clear FROM reader_pii)
         OR NOT {tagged(D.CATALOG, D.SCHEMA, 'bronze_users', 'email', gov.EMAIL_TAG)}
       THEN email ELSE {redact('email')} END AS email,
  CASE WHEN (SELECT clear FROM reader_pii)
         OR NOT {tagged(D.CATALOG, D.SCHEMA, 'bronze_users', 'phone', gov.PHONE_TAG)}
       THEN phone
       WHEN length({_PHONE_DIGITS}) >= 4 THEN '***' || right({_PHONE_DIGITS}, 4) END AS phone
FROM learners""")


def policy_sql_functions(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER) -> DataFrame:
    """The email mask and region filter as SQL functions of the reader, used in a query."""
    inp = Inputs(spark, data_dir)
    suffix = uuid.uuid4().hex[:8]
    policy_view, users_view = f"quiz_policy_{suffix}", f"quiz_users_{suffix}"
    policy(inp).createOrReplaceTempView(policy_view)
    cleaned_users(inp).createOrReplaceTempView(users_view)
    mask_fn, filter_fn = gov.define_reader_functions(spark, policy_view, reader, f"email_for_reader_{suffix}",
                                                     f"region_for_reader_{suffix}", temporary=True)
    return spark.sql(f"SELECT user_id, {mask_fn}(email) AS masked, {filter_fn}(region) AS visible "
                     f"FROM {users_view}")


POLICY_SQL_FUNCTIONS_SQL = with_ctes([CLEAN_USERS_CTE] + reader_ctes(D.MASKED_READER), f"""
SELECT user_id,
  CASE WHEN (SELECT clear FROM reader_pii) THEN email ELSE {redact('email')} END AS masked,
  EXISTS (SELECT 1 FROM reader_policy p WHERE p.allowed_region = 'ALL'
          OR p.allowed_region = u.region) AS visible
FROM clean_users u""")


# ---------------------------------------------------------- answer reads

def attempt_enriched(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER) -> DataFrame:
    """Answers joined to the governed user dimension of one reader."""
    inp = Inputs(spark, data_dir)
    return model.attempt_enriched(history_facts(inp), governed_users(inp, reader))


ATTEMPT_ENRICHED_SQL = with_ctes(HISTORY + _governed_sql(D.MASKED_READER), """
SELECT f.attempt_id, f.user_id, g.display_name, g.email, g.region, g.department, f.question_id,
       f.domain, f.is_correct, f.mode, f.answered_at
FROM fact f JOIN governed_users g ON f.user_id = g.user_id""")


def _region_summary(inp: Inputs, reader: str) -> DataFrame:
    return acc.region_summary(history_facts(inp), gov.row_filter(cleaned_users(inp),
                                                                 reader_policy(inp, reader)))


def region_summary(spark: SparkSession, data_dir: str, reader: str = D.READER) -> DataFrame:
    """Accuracy by learner region over history, restricted to the reader's regions."""
    return _region_summary(Inputs(spark, data_dir), reader)


REGION_SUMMARY_BODY = f"""
SELECT u.region, count(*) AS attempts,
       {pct('count(*) FILTER (WHERE f.is_correct)', 'count(f.is_correct)')} AS accuracy_pct
FROM fact f JOIN visible_users u ON f.user_id = u.user_id GROUP BY u.region"""

REGION_SUMMARY_SQL = with_ctes(HISTORY + [CLEAN_USERS_CTE] + reader_ctes(D.READER),
                               REGION_SUMMARY_BODY)


def region_comparison(spark: SparkSession, data_dir: str, reader: str = D.READER) -> DataFrame:
    """How regions compare: the reader's visible regions ranked by accuracy."""
    return acc.region_comparison(_region_summary(Inputs(spark, data_dir), reader))


REGION_COMPARISON_SQL = with_ctes(
    HISTORY + [CLEAN_USERS_CTE] + reader_ctes(D.READER) + [f"summary AS ({REGION_SUMMARY_BODY})"],
    """SELECT *, CAST(row_number() OVER (ORDER BY accuracy_pct ASC NULLS LAST,
                                        region ASC NULLS LAST) AS INTEGER) AS rank FROM summary""")


def column_mask(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER) -> DataFrame:
    """The answer union with the actor column masked for the reader, without tags."""
    inp = Inputs(spark, data_dir)
    return gov.mask_columns(answer_union(inp), {"actor": redact_email},
                            gov.pii_clear(reader_policy(inp, reader)))


COLUMN_MASK_SQL = with_ctes(ANSWERS + [CLEAN_USERS_CTE] + reader_ctes(D.MASKED_READER), f"""
SELECT source, CASE WHEN (SELECT clear FROM reader_pii) THEN actor ELSE {redact('actor')} END AS actor,
       question_id, domain, is_correct, mode, answered_at
FROM all_attempts""")


def tag_masking(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER,
                catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> DataFrame:
    """Live answers with every email-tagged column masked for the reader."""
    inp = Inputs(spark, data_dir)
    return gov.tag_masking(inp("app_answers", model.APP_ATTEMPT_COLUMNS), reader_policy(inp, reader),
                           inp("column_tags"), catalog, schema, "app_attempts")


TAG_MASKING_SQL = with_ctes([CLEAN_USERS_CTE] + reader_ctes(D.MASKED_READER), f"""
SELECT attempt_id,
  CASE WHEN (SELECT clear FROM reader_pii)
         OR NOT {tagged(D.CATALOG, D.SCHEMA, 'app_attempts', 'principal', gov.EMAIL_TAG)}
       THEN principal ELSE {redact('principal')} END AS principal,
  session_id, mode, question_id, domain, is_correct, answered_at
FROM app_answers""")


# ---------------------------------------------------------- policy reports

def tagged_columns(spark: SparkSession, data_dir: str, catalog: str = D.CATALOG,
                   schema: str = D.SCHEMA, tag: str = gov.EMAIL_TAG) -> DataFrame:
    """Columns carrying a tag in one schema, ordered by table and column."""
    return gov.tagged_columns(Inputs(spark, data_dir)("column_tags"), catalog, schema, tag)


TAGGED_COLUMNS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY table_name, column_name, tag_value NULLS FIRST) AS INTEGER)
       AS position
FROM column_tags
WHERE catalog_name = {lit(D.CATALOG)} AND schema_name = {lit(D.SCHEMA)}
  AND tag_name = {lit(gov.EMAIL_TAG)} AND column_name IS NOT NULL"""


def set_tags(spark: SparkSession, data_dir: str, catalog: str = D.CATALOG, schema: str = D.SCHEMA,
             table: str = "dim_user", column: str | None = None,
             tag: str = gov.CERTIFICATION_TAG, value: str | None = "certified") -> DataFrame:
    """The tag table after setting one tag (a table tag when ``column`` is None)."""
    return gov.set_tag(Inputs(spark, data_dir)("column_tags"), catalog, schema, table, column, tag,
                       value)


SET_TAGS_SQL = f"""
SELECT * FROM column_tags
WHERE NOT (catalog_name = {lit(D.CATALOG)} AND schema_name = {lit(D.SCHEMA)}
           AND table_name = 'dim_user' AND column_name IS NULL
           AND tag_name = {lit(gov.CERTIFICATION_TAG)})
UNION ALL
SELECT {lit(D.CATALOG)}, {lit(D.SCHEMA)}, 'dim_user', NULL, {lit(gov.CERTIFICATION_TAG)}, 'certified'"""


def replace_by_key(spark: SparkSession, data_dir: str, principal: str = D.RUNNER,
                   pii_access: bool = True, allowed_region: str = gov.ALL_REGIONS) -> DataFrame:
    """The policy table with all rows of one principal replaced by one new row."""
    return gov.replace_by_key(policy(Inputs(spark, data_dir)), principal, pii_access, allowed_region)


REPLACE_BY_KEY_SQL = with_ctes([POLICY_CTE], f"""
SELECT principal, pii_access, allowed_region FROM policy WHERE principal <> {lit(D.RUNNER)}
UNION ALL SELECT {lit(D.RUNNER)}, true, 'ALL'""")


def update_where(spark: SparkSession, data_dir: str, principal: str = D.RUNNER,
                 pii_access: bool = False, allowed_region: str = D.RUNNER_REGION) -> DataFrame:
    """The policy table with PII flag and region set on one principal's rows."""
    return gov.update_where(policy(Inputs(spark, data_dir)), principal, pii_access, allowed_region)


UPDATE_WHERE_SQL = with_ctes([POLICY_CTE], f"""
SELECT principal,
       CASE WHEN principal = {lit(D.RUNNER)} THEN false ELSE pii_access END AS pii_access,
       CASE WHEN principal = {lit(D.RUNNER)} THEN {lit(D.RUNNER_REGION)} ELSE allowed_region END
         AS allowed_region
FROM policy""")


def group_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each principal's effective policy rows through direct rules and groups."""
    inp = Inputs(spark, data_dir)
    return gov.group_policy(clean.clean_access_control(inp("access_rules")), inp("group_members"))


GROUP_POLICY_BODY = """
SELECT DISTINCT principal, allowed_region, pii_access FROM (
  SELECT principal, allowed_region, pii_access FROM policy
  UNION ALL
  SELECT lower(trim(m.principal)) AS principal, p.allowed_region, p.pii_access
  FROM group_members m JOIN policy p ON p.principal = lower(trim(m.group_name))) t"""

GROUP_POLICY_SQL = with_ctes([POLICY_CTE], GROUP_POLICY_BODY)


def reader_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per principal: clear emails or not, visible users and their answers."""
    inp = Inputs(spark, data_dir)
    effective = gov.group_policy(clean.clean_access_control(inp("access_rules")), inp("group_members"))
    return gov.reader_visibility(effective, cleaned_users(inp), history_facts(inp))


READER_VISIBILITY_SQL = with_ctes(
    HISTORY + [CLEAN_USERS_CTE, POLICY_CTE, f"gp AS ({GROUP_POLICY_BODY})"], """
SELECT f.principal, f.pii_clear,
       (SELECT count(DISTINCT v.user_id) FROM gp g JOIN clean_users v
          ON g.allowed_region = 'ALL' OR g.allowed_region = v.region
        WHERE g.principal = f.principal) AS visible_users,
       (SELECT count(*) FROM fact x WHERE x.user_id IN (
          SELECT v.user_id FROM gp g JOIN clean_users v
            ON g.allowed_region = 'ALL' OR g.allowed_region = v.region
          WHERE g.principal = f.principal)) AS visible_answers
FROM (SELECT principal, coalesce(bool_or(coalesce(pii_access, false)), false) AS pii_clear
      FROM gp GROUP BY principal) f""")


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who can read or modify each table, from grant history and group membership."""
    inp = Inputs(spark, data_dir)
    return gov.effective_privileges(inp("privilege_grants"), inp("group_members"))


EFFECTIVE_PRIVILEGES_SQL = """
WITH held AS (
  SELECT principal, privilege, securable_type, catalog_name, schema_name, table_name
  FROM (SELECT principal, privilege, securable_type, catalog_name, schema_name, table_name,
               arg_max(action, change_id) AS action
        FROM privilege_grants GROUP BY ALL) t
  WHERE action = 'GRANT'),
holds AS (
  SELECT * FROM held
  UNION
  SELECT m.principal, h.privilege, h.securable_type, h.catalog_name, h.schema_name, h.table_name
  FROM group_members m JOIN held h ON h.principal = m.group_name),
pairs AS (SELECT DISTINCT principal, catalog_name, schema_name, table_name
          FROM holds WHERE securable_type = 'TABLE'),
flags AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM holds h WHERE h.principal = p.principal AND h.privilege = 'USE CATALOG'
            AND h.securable_type = 'CATALOG' AND h.catalog_name = p.catalog_name) AS uc,
    EXISTS (SELECT 1 FROM holds h WHERE h.principal = p.principal AND h.privilege = 'USE SCHEMA'
            AND h.securable_type = 'SCHEMA' AND h.catalog_name = p.catalog_name
            AND h.schema_name = p.schema_name) AS us,
    EXISTS (SELECT 1 FROM holds h WHERE h.principal = p.principal AND h.securable_type = 'TABLE'
            AND h.privilege IN ('SELECT', 'ALL PRIVILEGES') AND h.catalog_name = p.catalog_name
            AND h.schema_name = p.schema_name AND h.table_name = p.table_name) AS sel,
    EXISTS (SELECT 1 FROM holds h WHERE h.principal = p.principal AND h.securable_type = 'TABLE'
            AND h.privilege IN ('MODIFY', 'ALL PRIVILEGES') AND h.catalog_name = p.catalog_name
            AND h.schema_name = p.schema_name AND h.table_name = p.table_name) AS mdf
  FROM pairs p)
SELECT principal, catalog_name, schema_name, table_name, (uc AND us AND sel) AS can_select,
       (uc AND us AND mdf) AS can_modify
FROM flags WHERE (uc AND us AND sel) OR (uc AND us AND mdf)"""


def pii_access_audit(spark: SparkSession, data_dir: str, action: str = D.AUDIT_ACTION,
                     pattern: str = D.AUDIT_PATTERN) -> DataFrame:
    """Who read a sensitive table, from the audit log (copies counted once)."""
    return gov.pii_access_audit(Inputs(spark, data_dir)("audit_events"), action, pattern)


PII_ACCESS_AUDIT_SQL = f"""
SELECT email, full_name_arg, count(*) AS reads, min(event_time) AS first_read,
       max(event_time) AS last_read
FROM (SELECT DISTINCT event_id, event_time, user_identity.email AS email,
             request_params.full_name_arg AS full_name_arg
      FROM audit_events
      WHERE action_name = {lit(D.AUDIT_ACTION)}
        AND request_params.full_name_arg LIKE {lit(D.AUDIT_PATTERN)}) t
GROUP BY email, full_name_arg"""


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which read rights nobody used, so that they can be revoked."""
    inp = Inputs(spark, data_dir)
    return gov.access_review(inp("privilege_grants"), inp("group_members"), inp("audit_events"))


ACCESS_REVIEW_SQL = f"""
WITH rights AS ({EFFECTIVE_PRIVILEGES_SQL}),
events AS (
  SELECT DISTINCT event_id, event_time, lower(user_identity.email) AS email,
         lower(request_params.full_name_arg) AS table_read
  FROM audit_events WHERE action_name = 'getTable')
SELECT principal, catalog_name, schema_name, table_name, count(event_id) AS reads,
       max(event_time) AS last_read, count(event_id) = 0 AS unused
FROM rights LEFT JOIN events
  ON email = lower(principal) AND table_read = lower(catalog_name || '.' || schema_name || '.' || table_name)
WHERE can_select AND principal NOT IN (SELECT group_name FROM group_members)
GROUP BY ALL"""


AUDITED_TABLES = {"learners": "bronze_users", "question_bank": "bronze_questions", "attempt_log": "bronze_attempts",
                  "access_rules": "bronze_access_control", "app_answers": "app_attempts", "quiz_sessions": "quiz_sessions",
                  "audit_events": "audit_events", "privilege_grants": "privilege_grants", "group_members": "group_members"}


def email_tag_audit(spark: SparkSession, data_dir: str, catalog: str = "assess_prod", schema: str = D.SCHEMA) -> DataFrame:
    """Every stored column that holds email addresses, and whether a tag covers it: masks miss untagged ones."""
    inp = Inputs(spark, data_dir)
    return gov.email_columns({table: inp(name) for name, table in AUDITED_TABLES.items()}, inp("column_tags"), catalog, schema)


def _email_rows(name: str, column: str) -> str:
    return f"""SELECT '{AUDITED_TABLES[name]}' AS table_name, '{column}' AS column_name, count(*) AS email_rows
FROM {name} WHERE regexp_matches({column}, '{gov.EMAIL}')"""


EMAIL_TAG_AUDIT_SQL = f"""
SELECT *, EXISTS (SELECT 1 FROM column_tags t WHERE t.catalog_name = 'assess_prod' AND t.schema_name = '{D.SCHEMA}'
  AND t.table_name = c.table_name AND t.column_name = c.column_name AND t.tag_name = '{gov.EMAIL_TAG}') AS tagged
FROM (""" + "\nUNION ALL ".join(_email_rows(name, column) for name, columns in {
    "learners": "display_name email region department phone source_file",
    "question_bank": "domain question options_json explanation concept source_file",
    "attempt_log": "session_id mode client source_file", "access_rules": "principal_email allowed_region source_file",
    "app_answers": "attempt_id principal session_id mode domain", "quiz_sessions": "session_id principal",
    "audit_events": "service_name action_name user_identity.email request_params.full_name_arg",
    "privilege_grants": "action privilege securable_type catalog_name schema_name table_name principal",
    "group_members": "principal group_name"}.items() for column in columns.split()) + ") c WHERE email_rows > 0"
