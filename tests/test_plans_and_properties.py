"""Plan shape checks and property tests.

Plans: the jobs stay on the JVM (no Python evaluation) and their scans read
only the columns they need, with filters pushed to the Parquet reader.
Properties (hypothesis): cleaning is idempotent, a governed read never adds
rows, and gating is idempotent. Generated rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quizlake.operators import clean, governance as gov
from quizlake.operators.quality import expect_or_drop
from quizlake.plans import governed, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(reports.clean_attempts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(attempt_id), IsNotNull(user_id), IsNotNull(question_id)]" in plan
    scan = [line for line in plan.splitlines() if "attempt_log.parquet" in line][0]
    assert "client" not in scan and "source_file" not in scan


def test_first_landing_is_cut_before_the_shuffle(spark, small_dir):
    plan = reports.clean_attempts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


texts = st.one_of(st.none(), st.sampled_from(["a", " a", "a ", "A", "a\t", "", "é", "North"]))
ints = st.one_of(st.none(), st.integers(min_value=-1, max_value=3))
user_rows = st.lists(st.tuples(ints, texts, texts, texts, texts, ints, texts, st.just("f")), max_size=25)
USERS = ("user_id bigint, display_name string, email string, region string, department string, "
         "is_owner int, phone string, source_file string")


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=user_rows)
def test_cleaning_users_is_idempotent(spark, rows):
    once = clean.clean_users(spark.createDataFrame(rows, USERS))
    again = clean.clean_users(once.select("user_id", "display_name", "email", "region", "department",
                                          once.is_owner.cast("int").alias("is_owner")))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


policy_rows = st.lists(st.tuples(st.sampled_from(["r@x.org", "s@x.org"]), st.one_of(st.none(), st.booleans()),
                                 st.one_of(st.none(), st.sampled_from(["ALL", "North", "a", "East"]))),
                       max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=user_rows, rules=policy_rows)
def test_governed_read_never_adds_rows(spark, rows, rules):
    users = clean.clean_users(spark.createDataFrame(rows, USERS))
    policy = spark.createDataFrame(rules, "principal string, pii_access boolean, allowed_region string")
    visible = gov.row_filter(users, gov.reader_rows(policy, "r@x.org"))
    assert visible.count() <= users.count()
    assert visible.exceptAll(users).count() == 0


live_rows = st.lists(st.tuples(st.text(min_size=1, max_size=3), ints, st.one_of(st.none(), st.integers(0, 5)),
                               st.one_of(st.none(), st.just(dt.datetime(2026, 1, 5)))), max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=live_rows)
def test_gate_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "attempt_id string, is_correct int, question_id bigint, answered_at timestamp")
    once = expect_or_drop(df)
    assert sorted(map(tuple, expect_or_drop(once).collect()), key=repr) == \
        sorted(map(tuple, once.collect()), key=repr)
    assert all(r.is_correct in (0, 1) and r.question_id is not None for r in once.collect())
