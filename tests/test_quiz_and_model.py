"""Quiz draws, grading, saving, and the Rasch fit against a dense Newton solve.

Sessions, principals and answers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quizlake.operators import clean, quiz
from quizlake.operators.model import APP_ATTEMPTS_SCHEMA
from quizlake.plans import stages
from quizlake.sources.catalog import Lakehouse

BANK = ("question_id bigint, domain string, question string, options_json string, answer int, "
        "explanation string, concept string")


def _sessions(spark, n):
    return spark.range(n).select(F.concat(F.lit("app-"), F.col("id").cast("string")).alias("session_id"),
                                 F.lit("p@x.org").alias("principal"),
                                 F.lit(dt.datetime(2026, 5, 1)).alias("started_at"))


def _bank(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "question_id bigint")


def test_draw_gives_k_distinct_bank_questions_per_session(spark):
    bank = _bank(spark, list(range(100, 115)) + [100, None])
    out = quiz.draw_quiz(_sessions(spark, 300), bank, n=10, seed=3).collect()
    per = {}
    for r in out:
        per.setdefault(r.session_id, []).append(r)
    assert len(per) == 300
    for rows in per.values():
        assert sorted(r.position for r in rows) == list(range(1, 11))
        ids = [r.question_id for r in rows]
        assert len(set(ids)) == 10 and set(ids) <= set(range(100, 115))


def test_draw_is_uniform_and_repeatable(spark):
    bank = _bank(spark, range(12))
    sessions = _sessions(spark, 3000)
    first = quiz.draw_quiz(sessions, bank, n=4, seed=11)
    rows = first.collect()
    counts = Counter(r.question_id for r in rows)
    expected = 3000 * 4 / 12
    chi2 = sum((c - expected) ** 2 / expected for c in counts.values())
    assert len(counts) == 12 and chi2 < 40  # 11 degrees of freedom; 40 is far in the tail
    lead = Counter(r.question_id for r in rows if r.position == 1)
    chi2_lead = sum((c - 250) ** 2 / 250 for c in lead.values())
    assert chi2_lead < 40
    again = quiz.draw_quiz(sessions, bank, n=4, seed=11).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    other = quiz.draw_quiz(sessions, bank, n=4, seed=12).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, rows))


def test_draw_from_small_bank_returns_whole_bank(spark):
    out = quiz.draw_quiz(_sessions(spark, 5), _bank(spark, [7, 8, 9]), n=10, seed=1).collect()
    assert len(out) == 15
    assert all(sorted(r.question_id for r in out if r.session_id == s) == [7, 8, 9]
               for s in {r.session_id for r in out})


def test_grading_and_scores(spark):
    bank = spark.createDataFrame([(1, "Jobs", "q1", '["a","b"]', 1, "e1", "c1"),
                                  (2, "jobs", "q2", '["a","b"]', 0, "e2", None),
                                  (3, "jobs", "q3", '["a"]', None, "e3", None)], BANK)
    responses = spark.createDataFrame([("s", 1, 1, 1), ("s", 2, 2, None), ("s", 3, 3, 0), ("s", 4, 99, 0)],
                                      "session_id string, position int, question_id bigint, chosen int")
    graded = quiz.grade_answers(responses, bank)
    rows = {r.position: r for r in graded.collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].is_correct, rows[1].correct_letter) == (1, "B")
    assert rows[2].is_correct == 0 and rows[3].correct_letter is None
    score = quiz.session_score(graded).first()
    assert (score.correct, score.total, score.pct) == (1, 3, 33)


def test_retried_save_adds_nothing(spark):
    lh = Lakehouse.for_run(spark, "quiztest")
    bank = spark.createDataFrame([(1, "jobs", "q1", '["a","b"]', 1, "e", "c"),
                                  (2, "jobs", "q2", '["a","b"]', 0, "e", "c")], BANK)
    stages.app_tables_load(lh, bank.withColumn("source_file", F.lit("f")))
    responses = spark.createDataFrame([("s1", 1, 1, 1), ("s1", 2, 2, 1)],
                                      "session_id string, position int, question_id bigint, chosen int")
    sessions = _sessions(spark, 0).unionByName(
        spark.createDataFrame([("s1", "p@x.org", dt.datetime(2026, 5, 1))],
                              "session_id string, principal string, started_at timestamp"))
    first = stages.quiz_round_save(lh, responses, sessions, "2026-05-01 10:00:00").collect()
    assert lh.read("app_attempts").count() == 2
    second = stages.quiz_round_save(lh, responses, sessions, "2026-05-02 10:00:00").collect()
    assert lh.read("app_attempts").count() == 2
    assert first == second
    saved = lh.read("app_attempts").collect()
    assert {r.mode for r in saved} == {"app"}
    assert lh.read("app_attempts").schema.simpleString() == \
        spark.createDataFrame([], APP_ATTEMPTS_SCHEMA).schema.simpleString()


def test_app_bank_keeps_every_row(spark):
    bank = spark.createDataFrame([(1, " Jobs", "q", "[", 9, None, None, "f"), (1, "Jobs", "q", "[]", 0, None, None, "f"),
                                  (None, "x", "q", "[]", 0, None, None, "f")],
                                 BANK + ", source_file string")
    assert clean.app_question_bank(bank).count() == 3


def test_stamps_are_fresh_v4_uuids_with_writer_and_time(spark):
    import re
    responses = spark.createDataFrame([("s1", 1, 5, 0), ("s1", 2, 6, None), ("s2", 1, 5, 1)],
                                      "session_id string, position int, question_id bigint, chosen int")
    rows = quiz.stamp_rows(responses, "quiz-app", "2026-05-01 10:00:00").collect()
    ids = [r.attempt_id for r in rows]
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert len(rows) == 3 and len(set(ids)) == 3 and all(pattern.match(i) for i in ids)
    assert {r.saved_by for r in rows} == {"quiz-app"}
    assert {r.saved_at for r in rows} == {dt.datetime(2026, 5, 1, 10, 0)}
    again = {r.attempt_id for r in quiz.stamp_rows(responses, "quiz-app", "2026-05-01 10:00:00").collect()}
    assert again.isdisjoint(ids)
