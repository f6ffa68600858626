"""Reading the landed input tables.

Every input is a Parquet table named after its content under one data folder
(``<data_dir>/<name>.parquet``). Callers select the columns they need, so the
scan's read schema is pruned at the source and filters reach the Parquet
reader as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quizlake.session import apply_session_defaults

# Declared schemas of the inputs. Reading with a declared schema skips schema
# inference on every read and fails fast when a producer changes a type.
INPUT_SCHEMAS = {
    "learners": "user_id BIGINT, display_name STRING, email STRING, region STRING, "
                "department STRING, is_owner INT, phone STRING, source_file STRING",
    "question_bank": "question_id BIGINT, domain STRING, question STRING, options_json STRING, "
                     "answer INT, explanation STRING, concept STRING, source_file STRING",
    "attempt_log": "attempt_id BIGINT, user_id BIGINT, session_id STRING, mode STRING, "
                   "question_id BIGINT, is_correct INT, answered_at TIMESTAMP, client STRING, "
                   "source_file STRING",
    "access_rules": "principal_email STRING, allowed_region STRING, pii_access INT, "
                    "source_file STRING",
    "app_answers": "attempt_id STRING, principal STRING, session_id STRING, mode STRING, "
                   "question_id BIGINT, domain STRING, is_correct INT, answered_at TIMESTAMP",
    "quiz_sessions": "session_id STRING, principal STRING, started_at TIMESTAMP",
    "quiz_responses": "session_id STRING, position INT, question_id BIGINT, chosen INT",
    "audit_events": "event_id BIGINT, event_time TIMESTAMP, service_name STRING, "
                    "action_name STRING, user_identity STRUCT<email: STRING>, "
                    "request_params STRUCT<full_name_arg: STRING>",
    "load_history": "source_file STRING, table_name STRING, loaded_at TIMESTAMP",
    "column_tags": "catalog_name STRING, schema_name STRING, table_name STRING, "
                   "column_name STRING, tag_name STRING, tag_value STRING",
    "privilege_grants": "change_id BIGINT, action STRING, privilege STRING, "
                        "securable_type STRING, catalog_name STRING, schema_name STRING, "
                        "table_name STRING, principal STRING, changed_at TIMESTAMP",
    "group_members": "principal STRING, group_name STRING",
}

# Landing input -> raw (bronze) table it loads into.
BRONZE_TABLE_OF = {
    "learners": "bronze_users",
    "question_bank": "bronze_questions",
    "attempt_log": "bronze_attempts",
    "access_rules": "bronze_access_control",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one input table with its declared schema, optionally projected to ``columns``."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    df = reader.parquet(input_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Inputs:
    """Lazy access to all input tables of one data folder.

    Times in the inputs are UTC; opening a folder pins the session settings
    the jobs rely on (UTC session time zone, ANSI casts, adaptive execution).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_session_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __call__(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return read_input(self.spark, self.data_dir, name, columns)
