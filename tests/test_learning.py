"""Hand-worked cases of the reports on learners, exams, options and question release. All rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np

from helpers import duck
from quizlake.operators import learning
from quizlake.operators.erasure import erase_inactive
from quizlake.operators.governance import email_columns
from quizlake.plans import learning as learning_jobs
from quizlake.plans.learning import release_questions
from quizlake.plans.reference_sql import CLEAN_ATTEMPTS_CTE, with_ctes
from quizlake.plans.stages import TAGS_SCHEMA
from quizlake.session import new_work_dir
from quizlake.sources.catalog import Lakehouse
from quizlake.sources.inputs import Inputs
from quizlake.streaming.live import keep_answers_once


def test_versions_skip_missing_snapshots_and_padding(spark):
    rows = [(1, "Ann", "a@x.org", "N", "Ops", 0, "s1"), (1, " Ann ", "A@X.org", "N", "Ops", 0, "s2"), (2, "Bo", None, None, None, None, "s1"),
            (1, "Ann", "a@x.org", "E", "Ops", 0, "s4"), (1, "Ann", "a@x.org", "N", "Ops", 0, "s5"), (2, "Bo", None, None, None, None, "s3"),
            (1, "Ann", "a@x.org", None, "Ops", 0, "s5"), (None, "?", None, None, None, None, "s1")]
    learners = spark.createDataFrame(rows, "user_id long, display_name string, email string, region string, department string, "
                                           "is_owner int, source_file string")
    got = {(r.user_id, r.version, r.region, r.first_file, r.next_file) for r in learning.learner_versions(learners).collect()}
    assert got == {(1, 1, "N", "s1", "s4"), (1, 2, "E", "s4", "s5"), (1, 3, None, "s5", None), (2, 1, None, "s1", None)}


def test_only_practice_before_the_exam_counts(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    rows = [(1, "p", "practice", True, at(1, 9)), (1, "p", " Practice", False, at(2, 9)), (1, "e", "exam", True, at(2, 10)),
            (1, "e", "exam", False, at(2, 11)), (1, "p", "practice", True, at(2, 10)), (1, "p", "practice", True, at(3, 1)),
            (2, None, "exam", True, at(1, 1)), (2, None, "exam", None, at(1, 1)), (1, "late", "exam", True, at(4, 1))]
    attempts = spark.createDataFrame(rows, "user_id long, session_id string, mode string, is_correct boolean, answered_at timestamp")
    assert {tuple(r) for r in learning.exam_readiness(attempts).collect()} == {
        (50, 1, 2, 1, 50.0), (None, 1, 1, 1, 100.0), (70, 1, 1, 1, 100.0)}


def test_options_nobody_chose_and_chosen_ones_outside_the_list(spark):
    bank = spark.createDataFrame([(1, 0, '["a", "b"]'), (1, 0, '["a", "b"]'), (2, 1, "broken")], "question_id long, answer int, options_json string")
    responses = spark.createDataFrame([("s", 1, 1, 0), ("s", 2, 2, 1), ("s", 3, 2, None), ("s", 4, 9, 0)],
                                      "session_id string, position int, question_id long, chosen int")
    assert {tuple(r) for r in learning.option_analysis(responses, bank).collect()} == {
        (1, 0, True, 1, 2, 1, 50.0), (1, 1, False, 0, 0, 0, None), (2, 1, True, 1, 2, 1, 50.0), (2, None, False, 1, 2, 2, 100.0)}


def test_questions_are_released_once_or_quarantined_with_a_reason(spark):
    rows = [(1, "x", "q", '["a","b"]', 0), (1, " x", "q", '["a", "b"]', 0), (1, "x", "q", '["a"', 0), (2, "x", "q", '["a"]', 1),
            (3, "x", "q", '["a","b"]', 0), (3, "x", "q", '["a","b"]', 1), (None, "x", "q", '["a"]', 0), (4, "x", None, '["a"]', 0)]
    lh = Lakehouse.for_run(spark, "release")
    bank = spark.createDataFrame(rows, "question_id long, domain string, question string, options_json string, answer int")
    assert {tuple(r) for r in release_questions(lh, bank).collect()} == {
        (1, "released", 3, 2), (2, "broken", 1, 0), (3, "conflicting", 2, 2), (None, "missing_id", 1, 0), (4, "broken", 1, 0)}
    assert [(r.question_id, r.domain) for r in lh.read("questions_released").collect()] == [(1, " x")]
    assert sorted((r.question_id or 0, r.reason) for r in lh.read("questions_quarantine").collect()) == [
        (0, "missing_id"), (1, "unsound"), (2, "broken"), (3, "conflicting"), (3, "conflicting"), (4, "broken")]


def test_untagged_email_columns_are_found(spark):
    table = spark.sql("SELECT 'mail A.B@x.example now' AS note, 'a@b' AS plain, named_struct('email', 'c@d.ef', 'n', 1) AS who "
                      "UNION ALL SELECT NULL, 'x', NULL")
    tags = spark.createDataFrame([("c", "s", "t", "note", "class.email_address", None)], TAGS_SCHEMA)
    assert {tuple(r) for r in email_columns({"t": table}, tags, "c", "s").collect()} == {("t", "note", 1, True), ("t", "who.email", 1, False)}


def test_forecasts_beat_the_questions_own_past(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = learning_jobs.answer_forecast(spark, folder).toPandas()
    past = duck(folder).execute(with_ctes([CLEAN_ATTEMPTS_CTE], """
        SELECT question_id, (count(*) FILTER (is_correct) + 1) / (count(*) + 2) AS share FROM clean_attempts
        WHERE is_correct IS NOT NULL AND answered_at < TIMESTAMP '2026-10-01' GROUP BY question_id""")).df().set_index("question_id").share
    loss = lambda p: -np.log(np.where(rows.is_correct, p, 1 - p)).mean()
    assert len(rows) == rows.attempt_id.nunique() > 1000 and rows.probability.between(0, 1, inclusive="neither").all()
    assert loss(rows.probability) <= 0.99 * loss(rows.question_id.map(past).fillna(0.5))


def test_erasure_leaves_no_freed_address_and_runs_once(spark, small_dir):
    inp = Inputs(spark, small_dir)
    cutoff = "2026-09-01 00:00:00"
    first = erase_inactive(inp("learners"), inp("attempt_log"), inp("app_answers"), inp("quiz_sessions"), cutoff)
    erased = {r.user_id for r in first.report.collect()}
    assert erased and first.live_answers.count() == inp("app_answers").count()
    assert not erased & {r.user_id for r in first.learners.collect()}
    again = erase_inactive(first.learners, inp("attempt_log"), first.live_answers, first.rounds, cutoff)
    assert again.report.isEmpty()


def test_saves_in_several_runs_are_counted_once(spark):
    lh, folder, checkpoint = Lakehouse.for_run(spark, "once"), new_work_dir(spark, "saves"), new_work_dir(spark, "checkpoint")
    at = lambda minute: dt.datetime(2026, 3, 1, 9, minute)
    runs = [[("b", "s", 1, 1, at(5)), ("x", "s", 2, 3, at(5))], [("a", "s", 1, 0, at(4)), ("c", "s", 1, 1, at(6)), ("d", "t", 1, 1, at(1))], []]
    for rows in runs:
        batch = spark.createDataFrame(rows, "attempt_id string, session_id string, question_id long, is_correct int, answered_at timestamp")
        batch = batch.selectExpr("attempt_id", "'p' AS principal", "session_id", "'app' AS mode", "question_id", "'d' AS domain",
                                 "is_correct", "answered_at")
        batch.write.mode("append").parquet(folder)
        once = keep_answers_once(lh, spark.readStream.schema(batch.schema).parquet(folder), checkpoint)
    assert {(r.session_id, r.attempt_id, r.is_correct, r.saves) for r in once.collect()} == {("s", "a", 0, 3), ("t", "d", 1, 1)}
