"""Cleaning, metric and governance semantics on small hand-built rows.

The names and emails below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quizlake.functions.metrics import pct_half_even_whole, pct_half_up_1dp
from quizlake.functions.text import mask_phone, redact_email
from quizlake.operators import accuracy as acc
from quizlake.operators import clean, governance as gov, model
from quizlake.operators.quality import expect_or_drop, quality_rule_counts
from quizlake.operators.ranking import with_position
from quizlake.streaming.live import live_domain_accuracy

USERS = ("user_id bigint, display_name string, email string, region string, department string, "
         "is_owner int, phone string, source_file string")
ATTEMPTS = ("attempt_id bigint, user_id bigint, session_id string, mode string, question_id bigint, "
            "is_correct int, answered_at timestamp, client string, source_file string")
QUESTIONS = ("question_id bigint, domain string, question string, options_json string, answer int, "
             "explanation string, concept string, source_file string")
LIVE = ("attempt_id string, principal string, session_id string, mode string, question_id bigint, "
        "domain string, is_correct int, answered_at timestamp")
T = dt.datetime(2026, 3, 1, 10, 0)


def test_trim_removes_spaces_only(spark):
    rows = [(1, "  Ann  ", " ANN@Example.COM ", "North\t", " Ops ", 0, None, "f"),
            (1, "Ann", "ann@example.com", "North\t", "Ops", 0, None, "f")]
    out = clean.clean_users(spark.createDataFrame(rows, USERS)).collect()
    assert len(out) == 1
    assert out[0].region == "North\t" and out[0].email == "ann@example.com"


def test_users_deduplicated_by_whole_row_not_by_id(spark):
    rows = [(1, "Ann", "a@x.org", "North", "Ops", 0, None, "f1"),
            (1, "Ann ", "a@x.org", "North", "Ops", 0, None, "f2"),
            (2, "Bo", "b@x.org", "East", "Ops", 0, None, "f1"),
            (2, "Bo", "b@x.org", "East", "Sales", 0, None, "f2"),
            (None, "Nobody", "n@x.org", "East", "Ops", 0, None, "f1")]
    out = clean.clean_users(spark.createDataFrame(rows, USERS))
    counts = {r.user_id: r["count"] for r in out.groupBy("user_id").count().collect()}
    assert counts == {1: 1, 2: 2}


def test_earliest_landing_wins_and_null_time_counts_earliest(spark):
    rows = [(7, 1, "s", "exam", 3, 1, T, None, "a"),
            (7, 1, "s", "exam", 3, 0, T - dt.timedelta(hours=1), None, "b"),
            (8, 1, "s", "exam", 3, 1, T, None, "a"),
            (8, 1, "s", "exam", 3, 0, None, None, "b")]
    out = {r.attempt_id: r for r in clean.clean_attempts(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    assert out[7].is_correct is False and out[7].answered_at == T - dt.timedelta(hours=1)
    assert out[8].answered_at is None


def test_strict_casts_raise_and_lenient_casts_drop(spark):
    text = ("attempt_id string, user_id string, session_id string, mode string, question_id string, "
            "is_correct string, answered_at string")
    rows = [("x", "1", "s", "exam", "3", "1", "2026-03-01 10:00:00"),
            ("9", "1", "s", "exam", "3", "1", "2026-03-01 10:00:00")]
    df = spark.createDataFrame(rows, text)
    with pytest.raises(Exception):
        clean.clean_attempts(df).collect()
    assert [r.attempt_id for r in clean.clean_attempts(df, lenient=True).collect()] == [9]


def test_two_denominators(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1, "jobs", True, "exam", "s", T), (2, 1, 1, "jobs", False, "exam", "s", T),
         (3, 1, 1, "jobs", None, "exam", "s", T)],
        "attempt_id bigint, user_id bigint, question_id bigint, domain string, is_correct boolean, "
        "mode string, session_id string, answered_at timestamp")
    per_user = acc.user_domain_accuracy(fact).collect()[0]
    assert (per_user.attempts, per_user.accuracy_pct) == (3, 33.3)
    answers = model.all_attempts(fact, spark.createDataFrame([], LIVE))
    summary = acc.domain_summary(answers).collect()[0]
    assert (summary.attempts, summary.accuracy_pct) == (3, 50.0)


@pytest.mark.parametrize("correct,total,one_dp,whole", [
    (23, 80, 28.8, 29), (1, 8, 12.5, 12), (3, 8, 37.5, 38), (0, 5, 0.0, 0), (5, 5, 100.0, 100),
    (2, 3, 66.7, 67), (1, 6, 16.7, 17)])
def test_exact_roundings(spark, correct, total, one_dp, whole):
    df = spark.createDataFrame([(correct, total)], "c bigint, n bigint")
    row = df.select(pct_half_up_1dp("c", "n").alias("a"), pct_half_even_whole("c", "n").alias("b")).first()
    assert (row.a, row.b) == (one_dp, whole)


def test_percent_is_null_without_denominator(spark):
    df = spark.createDataFrame([(None, 0), (0, 0)], "c bigint, n bigint")
    assert [r.p for r in df.select(pct_half_up_1dp("c", "n").alias("p")).collect()] == [None, None]


def test_live_outcome_two_counts_in_summary_but_not_after_gate(spark):
    live = spark.createDataFrame([("a", "p", "s", "app", 1, "Jobs", 1, T), ("b", "p", "s", "app", 1, "Jobs", 2, T),
                                  ("c", "p", "s", "app", 1, "Jobs", None, T)], LIVE)
    fact = spark.createDataFrame([], "attempt_id bigint, user_id bigint, question_id bigint, domain string, "
                                     "is_correct boolean, mode string, session_id string, "
                                     "answered_at timestamp")
    summary = acc.domain_summary(model.all_attempts(fact, live)).collect()[0]
    assert (summary.attempts, summary.correct) == (3, 2)
    gated = live_domain_accuracy(fact, expect_or_drop(live)).collect()[0]
    assert (gated.attempts, gated.correct) == (1, 1)
    rules = {r.rule: (r.failed, r.kept) for r in quality_rule_counts(live).collect()}
    assert rules["valid_is_correct"] == (2, 1)


def test_live_domain_case_stays_apart_from_history(spark):
    fact = spark.createDataFrame([(1, 1, 5, "jobs", True, "exam", "s", T)],
                                 "attempt_id bigint, user_id bigint, question_id bigint, domain string, "
                                 "is_correct boolean, mode string, session_id string, answered_at timestamp")
    live = spark.createDataFrame([("a", "p", "s", "app", 5, "Jobs", 1, T)], LIVE)
    domains = {r.domain for r in acc.domain_summary(model.all_attempts(fact, live)).collect()}
    assert domains == {"jobs", "Jobs"}


def test_hard_questions_minimum_and_multiplicity(spark):
    answers = spark.createDataFrame(
        [("seed", "1", 1, "jobs", True, "exam", T)] * 2 + [("seed", "1", 2, "jobs", False, "exam", T)] * 3,
        "source string, actor string, question_id bigint, domain string, is_correct boolean, mode string, "
        "answered_at timestamp")
    questions = spark.createDataFrame([(1, "jobs", "Q1"), (2, "jobs", "Q2"), (2, "jobs\t", "Q2")],
                                      "question_id bigint, domain string, question string")
    out = {r.question_id: r.attempts for r in acc.hard_questions(answers, questions, 3).collect()}
    # Question 2 has two cleaned rows with the same text: each answer joins both.
    assert out == {2: 6}


def _policy(spark, rows):
    return spark.createDataFrame(rows, "principal string, pii_access boolean, allowed_region string")


def _users(spark):
    rows = [(1, "Ann", "ann@x.org", "North", "Ops", False), (2, "Bo", "bo@x.org", "East", "Ops", False),
            (3, "Cy", "cy@x.org", None, "Ops", False), (4, "Di", "di@x.org", "north", "Ops", False)]
    return spark.createDataFrame(rows, "user_id bigint, display_name string, email string, region string, "
                                       "department string, is_owner boolean")


def test_reader_without_policy_sees_nothing_and_is_masked(spark):
    policy = _policy(spark, [("boss@x.org", True, "ALL")])
    rows = gov.reader_rows(policy, "stranger@x.org")
    assert gov.row_filter(_users(spark), rows).count() == 0
    emails = {r.email for r in gov.mask_email(_users(spark), rows).collect()}
    assert emails == {"***@x.org"}


def test_all_and_regional_rows_show_each_user_once(spark):
    policy = _policy(spark, [("a@x.org", False, "ALL"), ("a@x.org", True, "North")])
    out = gov.row_filter(_users(spark), gov.reader_rows(policy, "a@x.org"))
    assert sorted(r.user_id for r in out.collect()) == [1, 2, 3, 4]
    masked = gov.mask_email(_users(spark), gov.reader_rows(policy, "a@x.org"))
    assert {r.email for r in masked.collect()} == {"ann@x.org", "bo@x.org", "cy@x.org", "di@x.org"}


def test_regional_reader_matches_exact_case_and_never_null_region(spark):
    policy = _policy(spark, [("r@x.org", None, "North")])
    out = gov.row_filter(_users(spark), gov.reader_rows(policy, "r@x.org"))
    assert [r.user_id for r in out.collect()] == [1]


def test_policy_edit_changes_next_read(spark, tmp_path):
    path = str(tmp_path / "policy")
    _policy(spark, [("r@x.org", False, "North")]).write.parquet(path)
    read = gov.row_filter(_users(spark), gov.reader_rows(spark.read.parquet(path), "r@x.org"))
    assert read.count() == 1
    path2 = str(tmp_path / "policy2")
    _policy(spark, [("r@x.org", False, "ALL")]).write.parquet(path2)
    assert gov.row_filter(_users(spark), gov.reader_rows(spark.read.parquet(path2), "r@x.org")).count() == 4


@pytest.mark.parametrize("email,masked", [
    ("a@b", "***@b"), ("a@b@c", "***@b"), ("ab", None), (None, None), ("a@", "***@")])
def test_redaction(spark, email, masked):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(redact_email(F.col("e")).alias("m")).first().m == masked


@pytest.mark.parametrize("phone,masked", [
    ("+1 (555) 010-2345", "***2345"), ("12 3", None), (None, None), ("tel 9876", "***9876")])
def test_phone_mask(spark, phone, masked):
    df = spark.createDataFrame([(phone,)], "p string")
    assert df.select(mask_phone(F.col("p")).alias("m")).first().m == masked


def test_group_policy_adds_group_rules(spark):
    rules = spark.createDataFrame([(" Analysts ", "East", 0), ("ann@x.org", "North", 1)],
                                  "principal_email string, allowed_region string, pii_access int")
    members = spark.createDataFrame([("ANN@x.org ", "analysts"), ("bo@x.org", "analysts")],
                                    "principal string, group_name string")
    out = {(r.principal, r.allowed_region) for r in
           gov.group_policy(clean.clean_access_control(rules.withColumn("source_file", F.lit("f"))),
                            members).collect()}
    assert out == {("analysts", "East"), ("ann@x.org", "North"), ("ann@x.org", "East"),
                   ("bo@x.org", "East")}


def test_revoke_without_regrant_removes_right(spark):
    schema = ("change_id bigint, action string, privilege string, securable_type string, catalog_name string, "
              "schema_name string, table_name string, principal string, changed_at timestamp")
    g = [(1, "GRANT", "USE CATALOG", "CATALOG", "c", None, None, "p", T),
         (2, "GRANT", "USE SCHEMA", "SCHEMA", "c", "s", None, "p", T),
         (3, "GRANT", "SELECT", "TABLE", "c", "s", "t", "p", T),
         (4, "REVOKE", "SELECT", "TABLE", "c", "s", "t", "p", T),
         (5, "GRANT", "MODIFY", "TABLE", "c", "s", "u", "grp", T),
         (6, "GRANT", "SELECT", "TABLE", "c", "s", "v", "p", T),
         (7, "REVOKE", "SELECT", "TABLE", "c", "s", "v", "p", T),
         (8, "GRANT", "SELECT", "TABLE", "c", "s", "v", "p", T)]
    members = spark.createDataFrame([("p", "grp")], "principal string, group_name string")
    out = {(r.principal, r.table_name): (r.can_select, r.can_modify) for r in
           gov.effective_privileges(spark.createDataFrame(g, schema), members).collect()}
    assert out == {("p", "u"): (False, True), ("p", "v"): (True, False)}


def test_positions_are_gapless_and_follow_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5003).alias("k"))
    out = with_position(df, [F.col("k")], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, 5001))
    assert all(a.k < b.k for a, b in zip(sorted(out, key=lambda r: r.pos), sorted(out, key=lambda r: r.pos)[1:]))


def test_approximate_distinct_is_exact_when_small_and_close_when_large(spark):
    small = spark.range(0, 80).select(F.lit("a").alias("domain"), F.col("id").cast("string").alias("actor"))
    large = spark.range(0, 20000).select(F.lit("b").alias("domain"),
                                         (F.col("id") % 7000).cast("string").alias("actor"))
    out = {r.domain: r for r in acc.approx_distinct_actors(small.unionByName(large)).collect()}
    assert out["a"].actors == 80 and out["a"].attempts == 80
    assert abs(out["b"].actors - 7000) / 7000 < 0.05 and out["b"].attempts == 20000


def test_item_discrimination_matches_brute_force(spark):
    # Made-up answers: 9 learners of rising skill, 2 questions.
    rows = []
    for u in range(9):
        for i in range(6):
            rows.append((u, 1, i < u * 6 // 9))       # question 1 tracks skill
            rows.append((u, 2, i % 2 == 0))            # question 2 does not
    rows.append((0, 1, None))
    fact = spark.createDataFrame(rows, "user_id bigint, question_id bigint, is_correct boolean")
    out = {r.question_id: r for r in acc.item_discrimination(fact).collect()}
    scores = {}
    for u, q, y in rows:
        if y is not None:
            scores.setdefault(u, []).append(y)
    avg = {u: sum(v) / len(v) for u, v in scores.items()}
    ordered = sorted(avg.values())
    lo, hi = ordered[(len(ordered) - 1) // 3], ordered[(2 * len(ordered) - 1) // 3]
    upper = {u for u, a in avg.items() if a >= hi}
    lower = {u for u, a in avg.items() if a <= lo}
    for q in (1, 2):
        up = [y for u, qq, y in rows if qq == q and u in upper and y is not None]
        low = [y for u, qq, y in rows if qq == q and u in lower and y is not None]
        assert out[q].upper_answers == len(up) and out[q].lower_answers == len(low)
        assert out[q].upper_pct == round(100 * sum(up) / len(up) + 1e-9, 1)
    assert out[1].discrimination > 50 and abs(out[2].discrimination) < 20
