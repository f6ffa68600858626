"""Structured Streaming jobs over live answers.

All runs use ``trigger(availableNow=True)``: each run drains what arrived
since the last one and stops, with progress kept in a checkpoint folder, so
a run stopped at any point resumes without losing or repeating input.

The live accuracy table is kept incrementally. Gated live answers stream
into ``ldp_app_attempts``; a second stream keeps per-domain counts as
streaming state (one row per domain, complete output mode) and rewrites
``live_domain_counts`` after each micro-batch. Every refresh then merges
those counts with per-domain counts of the history and overwrites
``mv_domain_accuracy``, also when no new live rows arrived (history may have
changed). Counts are merged, never percentages, and there is no watermark:
late rows always count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quizlake.functions.metrics import count_answered, outcome_int, pct_half_up_1dp
from quizlake.operators.quality import LIVE_ANSWER_RULES, expect_or_drop, rule_failure_metrics
from quizlake.sources.catalog import Lakehouse
from quizlake.sources.inputs import input_path
from quizlake.sources.files import is_folder

COUNTS_SCHEMA = "domain STRING, attempts BIGINT, answered BIGINT, correct BIGINT"
QUALITY_LOG_SCHEMA = ("batch_id BIGINT, rule STRING, failed BIGINT, kept BIGINT")


def stream_input(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """An input table of ``data_dir`` read as a stream of its Parquet files.

    A table is one file or a folder of part files. A stream starts from a
    folder, so a single file is picked by name from the folder that holds it.
    """
    reader = spark.readStream.schema(schema)
    path = input_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def drain_to_table(stream: DataFrame, lh: Lakehouse, table: str, checkpoint: str):
    """Append everything new in ``stream`` to ``table`` and stop (exactly once)."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).toTable(lh.name(table)))
    query.awaitTermination()
    return query


def history_domain_counts(fact: DataFrame) -> DataFrame:
    """Per-domain rows, non-null outcomes and true outcomes of the history."""
    outcome = outcome_int(F.col("is_correct"))
    return (fact.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("attempts"), count_answered(outcome).alias("answered"),
                 F.sum(outcome).cast("bigint").alias("correct")))


def merge_domain_counts(*counts: DataFrame) -> DataFrame:
    """Sum per-domain counts from several sources and add the accuracy."""
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return (union.groupBy("domain")
            .agg(F.sum("attempts").cast("bigint").alias("attempts"),
                 F.sum("answered").cast("bigint").alias("_answered"),
                 F.sum("correct").cast("bigint").alias("correct"))
            .select("domain", "attempts", "correct",
                    pct_half_up_1dp("correct", "_answered").alias("accuracy_pct")))


def live_domain_accuracy(fact: DataFrame, gated_live: DataFrame) -> DataFrame:
    """Accuracy by domain over history plus gated live answers (batch form)."""
    live = (gated_live.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("attempts"), count_answered(F.col("is_correct")).alias("answered"),
                 F.sum("is_correct").cast("bigint").alias("correct")))
    return merge_domain_counts(history_domain_counts(fact), live)


def gate_live_answers(lh: Lakehouse, live_stream: DataFrame, checkpoint: str,
                      rules: Mapping[str, str] = LIVE_ANSWER_RULES) -> DataFrame:
    """Append new live answers passing every rule to ``ldp_app_attempts``.

    The file sink commits each micro-batch exactly once. A second query over
    the same source counts failures per rule and appends them to
    ``live_quality_log``; a micro-batch that is repeated after a stop is
    logged once, because its id is looked up first. Returns the gated table.
    """
    lh.ensure("live_quality_log", QUALITY_LOG_SCHEMA)

    def log_failures(batch: DataFrame, batch_id: int) -> None:
        if lh.read("live_quality_log").where(F.col("batch_id") == batch_id).isEmpty():
            counts = batch.agg(*rule_failure_metrics(rules))
            per_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failed")) for r in rules])
            lh.append(counts.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.inline(per_rule),
                                    F.col("kept").cast("bigint")), "live_quality_log")

    (live_stream.writeStream.foreachBatch(log_failures).option("checkpointLocation", f"{checkpoint}-log")
     .trigger(availableNow=True).start().awaitTermination())
    drain_to_table(expect_or_drop(live_stream, rules), lh, "ldp_app_attempts", checkpoint)
    return lh.read("ldp_app_attempts")


def keep_answers_once(lh: Lakehouse, live_stream: DataFrame, checkpoint: str) -> DataFrame:
    """Bring ``live_answers_once`` up to date: the first save of every answer, and how often it was saved.

    A round asks each question once, so equal session and question mean one answer. First save and count are
    kept as streaming state; saves may come in any order and any time apart. Each run appends the answers
    that changed, and the view shows the version with the most saves. A repeated micro-batch changes nothing.
    """
    columns = ["answered_at", "attempt_id", "principal", "mode", "domain", "is_correct"]
    answers = (expect_or_drop(live_stream).groupBy("session_id", "question_id")
               .agg(F.min(F.struct(*columns)).alias("first"), F.count("*").alias("saves")))
    lh.ensure("live_answer_versions", "session_id STRING, question_id BIGINT, attempt_id STRING, principal STRING, mode STRING, "
                                      "domain STRING, is_correct INT, answered_at TIMESTAMP, saves BIGINT")

    def append(batch: DataFrame, batch_id: int) -> None:
        lh.append(batch.select("session_id", "question_id", "first.*", "saves"), "live_answer_versions")

    (answers.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return lh.view("live_answers_once", f"""
        SELECT session_id, question_id, v.attempt_id, v.principal, v.mode, v.domain, v.is_correct, v.answered_at, saves
        FROM (SELECT session_id, question_id, max(saves) AS saves,
                     max_by(struct(attempt_id, principal, mode, domain, is_correct, answered_at), saves) AS v
              FROM {lh.name('live_answer_versions')} GROUP BY session_id, question_id) t""")


def refresh_live_metrics(lh: Lakehouse, live_stream: DataFrame, fact: DataFrame, checkpoint_root: str,
                         rules: Mapping[str, str] = LIVE_ANSWER_RULES) -> DataFrame:
    """Drain new live answers through the gate and refresh the stored accuracy table.

    Returns ``mv_domain_accuracy`` as rewritten by this run. Failures per
    rule of each micro-batch are appended to ``live_quality_log``.
    """
    spark = lh.spark
    lh.ensure("live_domain_counts", COUNTS_SCHEMA)
    root = checkpoint_root.rstrip("/")

    gate_live_answers(lh, live_stream, f"{root}/gate", rules)

    live_counts = (spark.readStream.table(lh.name("ldp_app_attempts"))
                   .groupBy("domain")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        count_answered(F.col("is_correct")).alias("answered"),
                        F.sum("is_correct").cast("bigint").alias("correct")))

    def publish_counts(batch: DataFrame, batch_id: int) -> None:
        # Complete output: each batch is the whole per-domain state.
        lh.replace(batch.select("domain", "attempts", "answered", "correct"), "live_domain_counts")

    counter = (live_counts.writeStream.outputMode("complete").foreachBatch(publish_counts)
               .option("checkpointLocation", f"{root}/counts").trigger(availableNow=True).start())
    counter.awaitTermination()

    return lh.replace(merge_domain_counts(history_domain_counts(fact), lh.read("live_domain_counts")),
                      "mv_domain_accuracy")
