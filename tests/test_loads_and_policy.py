"""Loads refuse lossy types, streams read whole tables, and access rules apply on every run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quizlake.functions.quiz import parse_options
from quizlake.plans import pipeline, stages
from quizlake.session import new_work_dir
from quizlake.sources.catalog import Lakehouse


@pytest.fixture
def lh(spark):
    return Lakehouse.for_run(spark, "test")


def test_append_refuses_a_lossy_type(spark, lh):
    lh.ensure("t", "a BIGINT, b INT")
    lh.append(spark.sql("SELECT 1 AS a"), "t")
    with pytest.raises(TypeError, match="t.b is int"):
        lh.append(spark.sql("SELECT 1L AS a, CAST(2.7 AS DOUBLE) AS b"), "t")
    assert [tuple(r) for r in lh.read("t").collect()] == [(1, None)]


def test_options_are_a_list_of_strings_or_null(spark):
    texts = ['["a", "b\\"c"]', "[]", "[1,2]", '["a"] junk', '["a", null]', '["a"', '{"a": 1}', None, ' [ "x" ] ']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_options(F.col("t"))).collect()
    assert [r[0] for r in rows] == [["a", 'b"c'], [], None, None, None, None, None, None, ["x"]]


def test_streams_read_a_table_of_part_files(spark, small_dir):
    folder = new_work_dir(spark, "parts")
    table = spark.read.parquet(f"{small_dir}/app_answers.parquet")
    table.repartition(3).write.parquet(f"{folder}/app_answers.parquet")
    for source in (small_dir, folder):
        assert pipeline.stream_attempts(spark, source).count() == table.count()
    assert pipeline.expect_or_drop_job(spark, folder).count() == pipeline.expect_or_drop_job(spark, small_dir).count() > 0


def test_new_and_changed_rules_apply_on_the_next_run(spark, lh):
    schema = "principal_email STRING, pii_access BOOLEAN, allowed_region STRING"
    policy = lambda: sorted(map(tuple, lh.read("access_policy").select("principal", "pii_access", "allowed_region").collect()))
    lh.replace(spark.createDataFrame([("a", True, "ALL")], schema), "silver_access_control")
    stages.edit_policy(lh, "runner", False, "East")
    assert policy() == [("a", True, "ALL"), ("runner", False, "East")]
    lh.replace(spark.createDataFrame([("a", False, "West"), ("b", True, "East")], schema), "silver_access_control")
    stages.rebuild_policy(lh)
    assert policy() == [("a", False, "West"), ("b", True, "East"), ("runner", False, "East")]


def test_a_column_tagged_later_is_masked_on_the_next_read(spark):
    lh = Lakehouse.for_run(spark, "masking")
    lh.replace(spark.createDataFrame([("a@x.example", 1), (None, 2)], "principal string, n int"), "app_attempts")
    assert stages.masked_values(lh, "reader@x.example", "c", "s").count() == 0
    lh.append(spark.createDataFrame([("c", "s", "app_attempts", c, "class.email_address", "") for c in ("principal", "n")],
                                    stages.TAGS_SCHEMA), "column_tags")
    shown = {tuple(r) for r in stages.masked_values(lh, "reader@x.example", "c", "s").collect()}
    assert shown == {("app_attempts", "principal", "***@x.example", 1), ("app_attempts", "principal", None, 1)}
    assert {r.n for r in lh.read("app_attempts_governed").collect()} == {1, 2}


def test_views_build_only_what_they_read_and_only_once(spark, small_dir, monkeypatch):
    built = []
    replace = Lakehouse.replace
    monkeypatch.setattr(Lakehouse, "replace", lambda lh, df, table: built.append(table) or replace(lh, df, table))
    reports = pipeline.reporting_namespace(spark, small_dir)
    first = sorted(map(str, pipeline.report_view(reports, small_dir, "v_domain_summary").collect()))
    assert built == ["fact_attempt"]
    assert sorted(map(str, pipeline.report_view(reports, small_dir, "v_domain_summary").collect())) == first
    pipeline.report_view(reports, small_dir, "v_hard_questions")
    assert built == ["fact_attempt", "dim_question"]
    pipeline.report_view(reports, small_dir, "v_region_summary")
    pipeline.report_view(reports, small_dir, "v_attempt_enriched")
    assert built == ["fact_attempt", "dim_question", "dim_user", "access_policy"]


def test_changed_inputs_rebuild_a_derived_table(spark, lh):
    folder = new_work_dir(spark, "inputs")
    build = lambda: spark.read.parquet(folder)
    spark.range(2).write.parquet(folder)
    assert lh.derive("t", build, [folder]) and not lh.derive("t", build, [folder])
    spark.range(3).write.mode("append").parquet(folder)
    assert lh.derive("t", build, [folder]) and lh.read("t").count() == 5
