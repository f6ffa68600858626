"""Jobs over one input folder: loading, tables, streams and reports.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that write tables do so in a fresh namespace under
the shared work folder, using the stages in ``quizlake.plans.stages``; the
reference SQL of each job (``*_SQL``) sits at the end of this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import accuracy as acc
from quizlake.operators import clean, governance as gov, model
from quizlake.operators.erasure import erase_inactive
from quizlake.operators.layout import clustered, file_layout
from quizlake.operators.ranking import with_position
from quizlake.plans import defaults as D
from quizlake.plans import reference_sql as _ref
from quizlake.plans import stages
from quizlake.session import cut_lineage, new_work_dir
from quizlake.sources import landing
from quizlake.sources.catalog import Lakehouse
from quizlake.sources.csv_records import inferred_types, text_records
from quizlake.sources.inputs import BRONZE_TABLE_OF, Inputs, input_path
from quizlake.streaming import live


def landed_inputs(inp: Inputs) -> dict[str, DataFrame]:
    """The landing content of each raw table: parsed rows with their file path."""
    return {table: inp(name) for name, table in BRONZE_TABLE_OF.items()}


# ------------------------------------------- jobs over the input tables

def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: files and rows a load would add, and the rows landed in total."""
    inp = Inputs(spark, data_dir)
    return landing.load_report(landed_inputs(inp), inp("load_history"))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed answer rows of files not loaded before (what the next load appends)."""
    inp = Inputs(spark, data_dir)
    return landing.new_file_rows(inp("attempt_log"), inp("load_history"), "bronze_attempts")


def schema_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed learner rows of files not loaded before, all columns matched by name."""
    inp = Inputs(spark, data_dir)
    return landing.new_file_rows(inp("learners"), inp("load_history"), "bronze_users")


def force_reload(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Rows of chosen answer files reloaded regardless of history.

    ``files`` defaults to every answer file the load history records.
    """
    inp = Inputs(spark, data_dir)
    rows = inp("attempt_log")
    if files is not None:
        return landing.force_reload(rows, files)
    recorded = landing.loaded_files(inp("load_history"), "bronze_attempts")
    return rows.join(recorded, "source_file", "left_semi").select(*rows.columns)


def bootstrap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each raw table empty from the text of its first landed file, then report its columns.

    The first file is the one with the smallest path. Types are the narrowest that fit the file's
    values. A table that already exists is left unchanged. Columns are reported in file order (the load
    adds ``source_file``), with the row count right after creation.
    """
    lh = Lakehouse.for_run(spark, "bronze")
    files = Inputs(spark, data_dir)("landing_files")
    first = files.groupBy("table_name").agg(F.min("source_file").alias("source_file"))
    records = cut_lineage(text_records(files.join(first, ["table_name", "source_file"], "left_semi")))
    types = {(r.table_name, r.column_name): r.data_type for r in inferred_types(records).collect()}
    columns = []
    for table, names in records.where("line = 0").select("table_name", F.map_keys("fields")).collect():
        stages.create_raw_table(lh, table, names, {c: types[table, c] for c in names})
        created = lh.read(table)
        rows = created.count()
        columns += [(table, f.name, f.dataType.simpleString(), i, rows) for i, f in enumerate(created.schema.fields, 1)
                    if f.name != "source_file"]
    return spark.createDataFrame(columns, "table_name STRING, column_name STRING, data_type STRING, ordinal INT, rows BIGINT")


def fact_attempt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the answer fact table laid out by (domain, user_id) and read it back."""
    return clustered_write(spark, data_dir)


def user_domain_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the learner-domain accuracy table ``agg_domain_accuracy`` and read it back."""
    from quizlake.plans.reports import history_facts
    lh = Lakehouse.for_run(spark, "gold")
    return lh.replace(acc.user_domain_accuracy(history_facts(Inputs(spark, data_dir))),
                      "agg_domain_accuracy")


def app_question_bank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the quiz app's bank ``questions_app`` with every landed question row."""
    lh = Lakehouse.for_run(spark, "app")
    return lh.replace(clean.app_question_bank(Inputs(spark, data_dir)("question_bank")), "questions_app")


def _policy_namespace(spark: SparkSession, data_dir: str) -> Lakehouse:
    lh = Lakehouse.for_run(spark, "policy")
    rules = clean.clean_access_control(Inputs(spark, data_dir)("access_rules"))
    lh.replace(gov.policy_table(rules), "access_policy")
    return lh


def replace_policy_job(spark: SparkSession, data_dir: str, principal: str = D.RUNNER,
                       pii_access: bool = True, allowed_region: str = gov.ALL_REGIONS) -> DataFrame:
    """Replace one principal's policy rows by one row, rewriting the table through a staged copy."""
    lh = _policy_namespace(spark, data_dir)
    return lh.replace(gov.replace_by_key(lh.read("access_policy"), principal, pii_access,
                                         allowed_region), "access_policy")


def update_policy_job(spark: SparkSession, data_dir: str, principal: str = D.RUNNER,
                      pii_access: bool = False, allowed_region: str = D.RUNNER_REGION) -> DataFrame:
    """Set PII flag and region on one principal's policy rows, through a staged copy."""
    lh = _policy_namespace(spark, data_dir)
    return lh.replace(gov.update_where(lh.read("access_policy"), principal, pii_access,
                                       allowed_region), "access_policy")


def expect_or_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream live answers through the quality gate into ``ldp_app_attempts``; read it back."""
    inp = Inputs(spark, data_dir)
    lh = Lakehouse.for_run(spark, "live")
    source = live.stream_input(spark, data_dir, "app_answers", inp("app_answers").schema)
    return live.gate_live_answers(lh, source, new_work_dir(spark, "checkpoint"))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user dimension in full from the cleaned users."""
    lh = Lakehouse.for_run(spark, "dims")
    return lh.replace(clean.clean_users(Inputs(spark, data_dir)("learners")), "dim_user")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table laid out by (domain, user_id) and read it back."""
    from quizlake.plans.reports import history_facts
    lh = Lakehouse.for_run(spark, "gold")
    fact = history_facts(Inputs(spark, data_dir))
    return lh.replace(clustered(fact, stages.FACT_LAYOUT_KEYS, ["attempt_id"]), "fact_attempt")


def recluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table into its clustered layout; report rows and key range per file."""
    from quizlake.plans.reports import history_facts
    lh = Lakehouse.for_run(spark, "gold")
    lh.replace(history_facts(Inputs(spark, data_dir)), "fact_attempt")
    rewritten = lh.replace(clustered(lh.read("fact_attempt"), stages.FACT_LAYOUT_KEYS, ["attempt_id"]),
                           "fact_attempt")
    return file_layout(rewritten, stages.FACT_LAYOUT_KEYS)


def silver_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four cleaned tables from the landed raw rows; report their counts."""
    lh = Lakehouse.for_run(spark, "silver")
    return stages.silver_clean(lh, landed_inputs(Inputs(spark, data_dir)))


def gold_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then rebuild the gold tables and show accuracy by domain."""
    lh = Lakehouse.for_run(spark, "gold")
    stages.silver_clean(lh, landed_inputs(Inputs(spark, data_dir)))
    return stages.gold_model(lh)


def governance_apply_job(spark: SparkSession, data_dir: str, runner: str = D.RUNNER,
                         region: str = D.RUNNER_REGION) -> DataFrame:
    """Clean and model, then apply governance for the runner; show its restricted view."""
    inp = Inputs(spark, data_dir)
    lh = Lakehouse.for_run(spark, "gov")
    stages.silver_clean(lh, landed_inputs(inp))
    stages.gold_model(lh)
    return stages.governance_apply(lh, runner, region, inp("column_tags"))


def reporting_namespace(spark: SparkSession, data_dir: str) -> Lakehouse:
    """A namespace for reports over one input folder, with live answers and tags read in place."""
    lh = Lakehouse.for_run(spark, "reports")
    lh.attach("app_attempts", input_path(data_dir, "app_answers"))
    lh.attach("column_tags", input_path(data_dir, "column_tags"))
    return lh


def report_view(lh: Lakehouse, data_dir: str, view: str, reader: str = D.READER) -> DataFrame:
    """Read a reporting view, after building those tables it depends on whose inputs changed.

    A second read with the same inputs builds nothing. Live answers appended since are in the result.
    """
    inp = Inputs(lh.spark, data_dir)
    tables = {  # how each table is built, and the inputs it is built from
        "dim_question": (lambda: clean.clean_questions(inp("question_bank")), ["question_bank"]),
        "fact_attempt": (lambda: clustered(model.fact_attempt(clean.clean_attempts(inp("attempt_log")),
                                                              clean.clean_questions(inp("question_bank"))),
                                           stages.FACT_LAYOUT_KEYS, ["attempt_id"]), ["attempt_log", "question_bank"]),
        "dim_user": (lambda: clean.clean_users(inp("learners")), ["learners"]),
        "access_policy": (lambda: gov.policy_table(clean.clean_access_control(inp("access_rules"))), ["access_rules"]),
    }

    def prepare(name: str) -> None:
        for read in {"dim_user_governed": ["dim_user", "access_policy"], **stages.VIEW_READS}.get(name, []):
            prepare(read)
        if name in tables:
            build, names = tables[name]
            lh.derive(name, build, [input_path(data_dir, n) for n in names])
        elif name == "dim_user_governed":
            stages.bind_policy_functions(lh, reader)
        elif name in stages.VIEW_READS:
            stages.register_view(lh, name)

    prepare(view)
    return lh.read(view)


def all_attempts_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer union read through the registered view ``v_all_attempts``."""
    return report_view(reporting_namespace(spark, data_dir), data_dir, "v_all_attempts")


def domain_summary_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by domain read through the registered view ``v_domain_summary``."""
    return report_view(reporting_namespace(spark, data_dir), data_dir, "v_domain_summary")


def hard_questions_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hardest questions read through ``v_hard_questions``, ranked from the hardest."""
    hard = report_view(reporting_namespace(spark, data_dir), data_dir, "v_hard_questions")
    return with_position(hard, [F.col("accuracy_pct").asc_nulls_last(), F.col("question_id").asc_nulls_first(),
                                F.col("domain").asc_nulls_first(), F.col("question").asc_nulls_first()],
                         "rank")


def region_summary_view_job(spark: SparkSession, data_dir: str, reader: str = D.READER) -> DataFrame:
    """Accuracy by region for the reader, read through ``v_region_summary``."""
    return report_view(reporting_namespace(spark, data_dir), data_dir, "v_region_summary", reader)


def attempt_enriched_view_job(spark: SparkSession, data_dir: str,
                              reader: str = D.MASKED_READER) -> DataFrame:
    """Answers with governed user columns for the reader, read through ``v_attempt_enriched``."""
    return report_view(reporting_namespace(spark, data_dir), data_dir, "v_attempt_enriched", reader)


def schema_masking(spark: SparkSession, data_dir: str, reader: str = D.MASKED_READER,
                   catalog: str = D.CATALOG, schema: str = D.SCHEMA) -> DataFrame:
    """What ``reader`` sees in every column tagged as an email address, in all tables of the schema.

    Landed tables and tags are read in place; of the others, only tagged tables are built.
    """
    inp = Inputs(spark, data_dir)
    lh = Lakehouse.for_run(spark, "masking")
    for name, table in {**BRONZE_TABLE_OF, "app_answers": "app_attempts", "column_tags": "column_tags"}.items():
        lh.attach(table, input_path(data_dir, name))
    rules = clean.clean_access_control(inp("access_rules"))
    lh.replace(gov.policy_table(rules), "access_policy")
    users, questions = clean.clean_users(inp("learners")), clean.clean_questions(inp("question_bank"))
    attempts = clean.clean_attempts(inp("attempt_log"))
    built = {"silver_users": users, "silver_questions": questions, "silver_attempts": attempts, "silver_access_control": rules,
             "dim_user": users, "fact_attempt": model.fact_attempt(attempts, questions)}
    tagged = {t.table_name for t in gov.tagged_columns(inp("column_tags"), catalog, schema, gov.EMAIL_TAG).collect()}
    for table in built.keys() & tagged:
        lh.replace(built[table], table)
    return stages.masked_values(lh, reader, catalog, schema)


def csv_to_report(spark: SparkSession, data_dir: str, reader: str = D.READER) -> DataFrame:
    """The weakest domains, from the texts of all landed CSV files and the live answers."""
    lh = Lakehouse.for_run(spark, "csv")
    lh.attach("app_attempts", input_path(data_dir, "app_answers"))
    return stages.csv_to_report(lh, Inputs(spark, data_dir)("landing_files"), reader)


def stream_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy live answers into a downstream table with a checkpoint, then read it."""
    inp = Inputs(spark, data_dir)
    lh = Lakehouse.for_run(spark, "live")
    source = live.stream_input(spark, data_dir, "app_answers", inp("app_answers").schema)
    live.drain_to_table(source, lh, "app_attempts_copy", new_work_dir(spark, "checkpoint"))
    return lh.read("app_attempts_copy")


def live_answers_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live answer once, although a retried save writes its whole round again."""
    inp = Inputs(spark, data_dir)
    source = live.stream_input(spark, data_dir, "app_answers", inp("app_answers").schema)
    return live.keep_answers_once(Lakehouse.for_run(spark, "live"), source, new_work_dir(spark, "checkpoint"))


def inactive_learner_erasure(spark: SparkSession, data_dir: str, cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Erase learners inactive since ``cutoff`` (UTC) from user rows, live answers and rounds; what was erased."""
    inp = Inputs(spark, data_dir)
    lh = Lakehouse.for_run(spark, "erasure")
    erased = erase_inactive(inp("learners"), inp("attempt_log"), inp("app_answers"), inp("quiz_sessions"), cutoff)
    for table, rows in {"bronze_users": erased.learners, "app_attempts": erased.live_answers, "quiz_sessions": erased.rounds}.items():
        lh.replace(rows, table)
    return erased.report


def live_domain_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by domain over history plus quality-gated live answers."""
    from quizlake.operators.quality import expect_or_drop
    from quizlake.plans.reports import history_facts
    inp = Inputs(spark, data_dir)
    return live.live_domain_accuracy(history_facts(inp), expect_or_drop(inp("app_answers")))


def live_metrics_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream live answers through the gate and refresh the stored domain accuracy."""
    from quizlake.plans.reports import history_facts
    inp = Inputs(spark, data_dir)
    lh = Lakehouse.for_run(spark, "live")
    lh.replace(history_facts(inp), "fact_attempt")
    source = live.stream_input(spark, data_dir, "app_answers", inp("app_answers").schema)
    return stages.live_metrics_refresh(lh, source, new_work_dir(spark, "checkpoint"))


# ------------------------------------------------------- reference SQL

_LANDED_KINDS = {"bronze_users": "learners", "bronze_questions": "question_bank",
                 "bronze_attempts": "attempt_log", "bronze_access_control": "access_rules"}

LOAD_REPORT_SQL = """
WITH landed AS (
  """ + "\n  UNION ALL ".join(f"SELECT '{t}' AS table_name, source_file FROM {k}"
                            for t, k in _LANDED_KINDS.items()) + """),
per_file AS (SELECT table_name, source_file, count(*) AS n FROM landed GROUP BY ALL),
seen AS (SELECT DISTINCT table_name, source_file FROM load_history)
SELECT p.table_name,
       count(*) FILTER (WHERE s.source_file IS NULL) AS files_added,
       CAST(coalesce(sum(p.n) FILTER (WHERE s.source_file IS NULL), 0) AS BIGINT) AS rows_added,
       CAST(sum(p.n) AS BIGINT) AS rows_total
FROM per_file p LEFT JOIN seen s ON s.table_name = p.table_name AND s.source_file = p.source_file
GROUP BY p.table_name"""

INCREMENTAL_LOAD_SQL = """
SELECT * FROM attempt_log WHERE source_file NOT IN (
  SELECT source_file FROM load_history WHERE table_name = 'bronze_attempts')"""

SCHEMA_MERGE_LOAD_SQL = """
SELECT * FROM learners WHERE source_file NOT IN (
  SELECT source_file FROM load_history WHERE table_name = 'bronze_users')"""

FORCE_RELOAD_SQL = """
SELECT * FROM attempt_log WHERE source_file IN (
  SELECT source_file FROM load_history WHERE table_name = 'bronze_attempts')"""

SILVER_CLEAN_SQL = _ref.with_ctes(
    [_ref.CLEAN_USERS_CTE, _ref.CLEAN_QUESTIONS_CTE, _ref.CLEAN_ATTEMPTS_CTE, _ref.POLICY_CTE], """
SELECT 'silver_users' AS table_name, count(*) AS rows FROM clean_users
UNION ALL SELECT 'silver_questions', count(*) FROM clean_questions
UNION ALL SELECT 'silver_attempts', count(*) FROM clean_attempts
UNION ALL SELECT 'silver_access_control', count(*) FROM policy""")

GOVERNANCE_APPLY_SQL = _ref.with_ctes([_ref.CLEAN_USERS_CTE], f"""
SELECT user_id, display_name, {_ref.redact('email')} AS email, region
FROM clean_users WHERE region = {_ref.lit(D.RUNNER_REGION)}""")

LIVE_DOMAIN_ACCURACY_SQL = _ref.with_ctes(_ref.HISTORY + [_ref.GATED_CTE, """outcomes AS (
  SELECT domain, CAST(is_correct AS INTEGER) AS is_correct FROM fact
  UNION ALL SELECT domain, is_correct FROM gated)"""], f"""
SELECT domain, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct,
       {_ref.pct('CAST(sum(is_correct) AS BIGINT)', 'count(is_correct)')} AS accuracy_pct
FROM outcomes GROUP BY domain""")

LIVE_ANSWERS_ONCE_SQL = _ref.with_ctes([_ref.GATED_CTE], """
SELECT session_id, question_id, attempt_id, principal, mode, domain, is_correct, answered_at,
       count(*) OVER (PARTITION BY session_id, question_id) AS saves
FROM gated QUALIFY row_number() OVER (PARTITION BY session_id, question_id ORDER BY answered_at, attempt_id) = 1""")

INACTIVE_LEARNER_ERASURE_SQL = """
WITH named AS (SELECT *, lower(trim(email)) AS address FROM learners),
owners AS (SELECT DISTINCT user_id, address FROM named WHERE user_id IS NOT NULL),
live AS (SELECT lower(trim(principal)) AS address, answered_at AS seen_at FROM app_answers),
rounds AS (SELECT lower(trim(principal)) AS address, started_at AS seen_at FROM quiz_sessions),
active AS (
  SELECT user_id, max(seen_at) AS last_active FROM (
    SELECT user_id, answered_at AS seen_at FROM attempt_log WHERE user_id IN (SELECT user_id FROM owners)
    UNION ALL SELECT o.user_id, l.seen_at FROM owners o JOIN live l ON l.address = o.address
    UNION ALL SELECT o.user_id, r.seen_at FROM owners o JOIN rounds r ON r.address = o.address) t GROUP BY user_id),
erased AS (SELECT * FROM active WHERE last_active < TIMESTAMP '2026-07-01 00:00:00'),
freed AS (SELECT address FROM owners WHERE address IS NOT NULL
          GROUP BY address HAVING bool_and(user_id IN (SELECT user_id FROM erased))),
removed AS (SELECT * FROM named WHERE user_id IN (SELECT user_id FROM erased)
            OR (user_id IS NULL AND address IN (SELECT address FROM freed))),
theirs AS (SELECT * FROM owners WHERE address IN (SELECT address FROM freed))
SELECT user_id, last_active,
  (SELECT count(*) FROM removed r WHERE r.user_id = e.user_id
     OR r.address IN (SELECT address FROM theirs t WHERE t.user_id = e.user_id)) AS learner_rows,
  (SELECT count(*) FROM live l JOIN theirs t ON t.address = l.address WHERE t.user_id = e.user_id) AS live_answers,
  (SELECT count(*) FROM rounds r JOIN theirs t ON t.address = r.address WHERE t.user_id = e.user_id) AS rounds
FROM erased e"""

INCREMENTAL_GOLD_REFRESH_SQL = f"""
WITH before AS ({_ref.with_ctes(["""attempt_log AS (
    SELECT * FROM main.attempt_log
    WHERE source_file IN (SELECT source_file FROM load_history WHERE table_name = 'bronze_attempts'))"""]
    + _ref.HISTORY + [_ref.USER_DOMAIN_CTE], f"SELECT *, {_ref.pct('correct', 'attempts')} AS pct, 1 AS here FROM user_domain")}),
after AS ({_ref.with_ctes(_ref.HISTORY + [_ref.USER_DOMAIN_CTE],
                          f"SELECT *, {_ref.pct('correct', 'attempts')} AS pct, 1 AS here FROM user_domain")})
SELECT * FROM (
  SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.domain, b.domain) AS domain,
         coalesce(b.attempts, 0) AS attempts_before, CASE WHEN b.here = 1 THEN b.correct ELSE 0 END AS correct_before,
         b.pct AS accuracy_before, coalesce(a.attempts, 0) AS attempts,
         CASE WHEN a.here = 1 THEN a.correct ELSE 0 END AS correct, a.pct AS accuracy_pct
  FROM after a FULL JOIN before b ON a.user_id = b.user_id AND a.domain IS NOT DISTINCT FROM b.domain) t
WHERE attempts <> attempts_before OR correct IS DISTINCT FROM correct_before"""


def _shown(table: str, rows: str, columns: str) -> list[str]:
    """For each column: the values that the masked reader sees if the column is tagged."""
    return [f"""SELECT '{table}' AS table_name, '{c}' AS column_name, value, count(*) AS rows
FROM (SELECT CASE WHEN (SELECT clear FROM reader_pii) THEN {c} ELSE {_ref.redact(c)} END AS value FROM {rows}
      WHERE {_ref.tagged(D.CATALOG, D.SCHEMA, table, c, gov.EMAIL_TAG)}) t GROUP BY value""" for c in columns.split()]


SCHEMA_MASKING_SQL = _ref.with_ctes(_ref.HISTORY + [_ref.CLEAN_USERS_CTE] + _ref.reader_ctes(D.MASKED_READER), "\nUNION ALL ".join([
    *_shown("bronze_users", "learners", "display_name email region department phone source_file"),
    *_shown("bronze_questions", "question_bank", "domain question options_json explanation concept source_file"),
    *_shown("bronze_attempts", "attempt_log", "session_id mode client source_file"),
    *_shown("bronze_access_control", "access_rules", "principal_email allowed_region source_file"),
    *_shown("silver_users", "clean_users", "display_name email region department"),
    *_shown("silver_questions", "clean_questions", "domain question"),
    *_shown("silver_attempts", "clean_attempts", "session_id mode"),
    *_shown("silver_access_control", "(SELECT principal AS principal_email, allowed_region FROM policy)",
            "principal_email allowed_region"),
    *_shown("dim_user", "visible_users", "display_name email region department"),
    *_shown("fact_attempt", "fact", "domain mode session_id"),
    *_shown("app_attempts", "app_answers", "attempt_id principal session_id mode domain")]))
