"""Landing files, incremental loads, table writes and stream restarts.

File contents and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quizlake.operators.layout import clustered, file_layout
from quizlake.operators.quality import expect_or_drop
from quizlake.plans import stages
from quizlake.sources import landing
from quizlake.sources.catalog import Lakehouse
from quizlake.streaming import live

T = dt.datetime(2026, 3, 1, 10, 0)
LIVE = ("attempt_id string, principal string, session_id string, mode string, question_id bigint, "
        "domain string, is_correct int, answered_at timestamp")


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_headers_matched_by_name_with_quotes_and_newlines(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    _write(f"{root}/users", "users_1.csv", 'n,t\n1,"first ""quoted"" line\nsecond, with comma"\n')
    _write(f"{root}/users", "users_2 (1).csv", 'n,u,t\n2,extra,plain\n3,,"é ✓"\n')
    out = landing.read_landing(spark, [f"{root}/users/users_*.csv"], {"n": "bigint", "t": "string"},
                               root, "/landing")
    rows = {r.n: r for r in out.collect()}
    assert out.columns == ["n", "t", "u", "source_file"]
    assert rows[1].t == 'first "quoted" line\nsecond, with comma' and rows[1].u is None
    assert rows[2].u == "extra" and rows[3].t == "é ✓"
    assert rows[2].source_file == "/landing/users/users_2 (1).csv"


def test_strict_type_conflict_fails_the_load(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    _write(f"{root}/a", "a_1.csv", "n,t\nnot-a-number,x\n")
    try:
        landing.read_landing(spark, [f"{root}/a/*.csv"], {"n": "bigint", "t": "string"}).collect()
    except Exception:
        return
    raise AssertionError("a value that does not fit the column type must fail the load")


def _landed(spark, rows):
    return spark.createDataFrame(rows, "n bigint, extra string, source_file string")


def test_load_twice_then_renamed_copy(spark):
    lh = Lakehouse.for_run(spark, "loadtest")
    first = _landed(spark, [(1, None, "/l/a.csv"), (2, None, "/l/a.csv")])
    report = stages.bronze_load(lh, {"bronze_t": first}).collect()[0]
    assert (report.files_added, report.rows_added) == (1, 2)
    assert lh.read("bronze_t").columns == ["n", "source_file"]
    again = stages.bronze_load(lh, {"bronze_t": first}).collect()[0]
    assert (again.files_added, again.rows_added, again.rows_total) == (0, 0, 2)
    renamed = first.unionByName(_landed(spark, [(1, "x", "/l/a (1).csv"), (2, None, "/l/a (1).csv")]))
    third = stages.bronze_load(lh, {"bronze_t": renamed}).collect()[0]
    assert (third.files_added, third.rows_added) == (1, 2)
    table = lh.read("bronze_t")
    assert table.columns == ["n", "source_file", "extra"] and table.count() == 4
    assert lh.read("load_history").count() == 2


def test_replace_keeps_readers_consistent_and_views_see_appends(spark):
    lh = Lakehouse.for_run(spark, "tables")
    lh.ensure("answers", "d STRING, v INT")
    lh.append(spark.createDataFrame([("a", 1)], "d string, v int"), "answers")
    view = lh.view("per_d", f"SELECT d, count(*) AS n FROM {lh.name('answers')} GROUP BY d")
    assert view.collect()[0].n == 1
    lh.append(spark.createDataFrame([("a", 2)], "d string, v int"), "answers")
    assert lh.read("per_d").collect()[0].n == 2
    assert lh.ensure("answers", "d STRING, v INT") is False
    lh.replace(lh.read("answers").where("v > 1"), "answers")
    assert lh.read("per_d").collect()[0].n == 1


def test_clustered_files_do_not_overlap(spark):
    lh = Lakehouse.for_run(spark, "layout")
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 5 == 0, None).otherwise(F.concat(F.lit("d"), (F.col("id") % 4).cast("string")))
        .alias("domain"), (F.col("id") % 97).alias("user_id"), F.col("id").alias("attempt_id"))
    table = lh.replace(clustered(df, ["domain", "user_id"], ["attempt_id"], partitions=6), "fact")
    files = sorted(file_layout(table, ["domain", "user_id"]).collect(),
                   key=lambda r: ((r.min_domain is not None, r.min_domain or ""), r.min_user_id))
    assert sum(f.rows for f in files) == 4000 and len(files) > 1
    key = lambda d, u: (d is not None, d or "", u)
    for a, b in zip(files, files[1:]):
        assert key(a.max_domain, a.max_user_id) <= key(b.min_domain, b.min_user_id)


def test_live_refresh_resumes_without_double_counting(spark):
    lh = Lakehouse.for_run(spark, "livetest")
    source = tempfile.mkdtemp(prefix="live-src-")
    fact = spark.createDataFrame([(1, 1, 1, "jobs", True, "exam", "s", T)],
                                 "attempt_id bigint, user_id bigint, question_id bigint, domain string, "
                                 "is_correct boolean, mode string, session_id string, answered_at timestamp")
    lh.replace(fact, "fact_attempt")
    batch1 = spark.createDataFrame([("a", "p", "s", "app", 1, "jobs", 0, T), ("b", "p", "s", "app", 1, "jobs", 2, T)], LIVE)
    batch2 = spark.createDataFrame([("c", "p", "s", "app", 2, "Jobs", 1, T), ("d", "p", "s", "app", None, "jobs", 1, T)], LIVE)
    batch1.write.parquet(f"{source}/1")
    checkpoint = tempfile.mkdtemp(prefix="live-ck-")
    stream = lambda: spark.readStream.schema(batch1.schema).option("recursiveFileLookup", "true").parquet(source)
    stages.live_metrics_refresh(lh, stream(), checkpoint)
    batch2.write.parquet(f"{source}/2")
    stages.live_metrics_refresh(lh, stream(), checkpoint)
    stages.live_metrics_refresh(lh, stream(), checkpoint)
    expected = live.live_domain_accuracy(fact, expect_or_drop(batch1.unionByName(batch2)))
    got = {tuple(r) for r in lh.read("mv_domain_accuracy").collect()}
    assert got == {tuple(r) for r in expected.collect()}
    assert lh.read("ldp_app_attempts").count() == 2
    failures = lh.read("live_quality_log").groupBy("rule").agg(F.sum("failed").alias("f")).collect()
    assert {r.rule: r.f for r in failures} == {"valid_is_correct": 1, "valid_question_id": 1,
                                               "valid_answered_at": 0}


def test_landing_folder_loads_only_new_files(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    lh = Lakehouse.for_run(spark, "folder")
    _write(f"{root}/att", "attempts_1.csv", 'attempt_id,mode\n1,"exam"\n2,"practice"\n')
    types = {"attempt_id": "bigint", "mode": "string", "client": "string"}
    pattern = [f"{root}/att/attempts_*.csv"]
    first = stages.load_landing_folder(lh, "bronze_attempts", pattern, types, root, "/landing").first()
    assert (first.files_added, first.rows_added, first.rows_total) == (1, 2, 2)
    again = stages.load_landing_folder(lh, "bronze_attempts", pattern, types, root, "/landing").first()
    assert (again.files_added, again.rows_added, again.rows_total) == (0, 0, 2)
    _write(f"{root}/att", "attempts_2.csv", 'attempt_id,mode,client\n3,"exam","web"\n')
    _write(f"{root}/att", "attempts_1 (1).csv", 'attempt_id,mode\n1,"exam"\n2,"practice"\n')
    third = stages.load_landing_folder(lh, "bronze_attempts", pattern, types, root, "/landing").first()
    assert (third.files_added, third.rows_added, third.rows_total) == (2, 3, 5)
    table = lh.read("bronze_attempts")
    assert table.columns == ["attempt_id", "mode", "source_file", "client"]
    assert {r.source_file for r in table.collect()} == {
        "/landing/att/attempts_1.csv", "/landing/att/attempts_2.csv", "/landing/att/attempts_1 (1).csv"}
    assert table.where("client = 'web'").count() == 1


def test_governance_survives_a_rebuild_of_the_user_dimension(spark):
    # Made-up users, policy rows and tags.
    lh = Lakehouse.for_run(spark, "govtest")
    users = spark.createDataFrame([(1, "Ann", "ann@x.org", "North", "Ops", False),
                                   (2, "Bo", "bo@x.org", "East", "Ops", False)],
                                  "user_id bigint, display_name string, email string, region string, "
                                  "department string, is_owner boolean")
    rules = spark.createDataFrame([("r@x.org", "East", False)], "principal_email string, "
                                                               "allowed_region string, pii_access boolean")
    lh.replace(rules, "silver_access_control")
    lh.replace(users, "dim_user")
    tags = spark.createDataFrame([], "catalog_name string, schema_name string, table_name string, "
                                     "column_name string, tag_name string, tag_value string")
    stages.governance_apply(lh, "runner@x.org", "North", tags, "cat", "sch")
    stages.bind_policy_functions(lh, "r@x.org", "cat", "sch")
    before = lh.read("dim_user_governed").collect()
    assert [(r.user_id, r.email) for r in before] == [(2, "***@x.org")]
    lh.replace(users.unionByName(spark.createDataFrame(
        [(3, "Cy", "cy@x.org", "East", "Ops", False)], users.schema)), "dim_user")
    after = sorted((r.user_id, r.email) for r in lh.read("dim_user_governed").collect())
    assert after == [(2, "***@x.org"), (3, "***@x.org")]
    policy = {(r.principal, r.allowed_region, r.pii_access) for r in lh.read("access_policy").collect()}
    assert ("runner@x.org", "North", False) in policy and ("r@x.org", "East", False) in policy
    tag_rows = {(r.table_name, r.column_name, r.tag_name) for r in lh.read("column_tags").collect()}
    assert ("dim_user", "email", "class.email_address") in tag_rows


def test_forced_reload_appends_loaded_files_again(spark):
    lh = Lakehouse.for_run(spark, "forcetest")
    landed = _landed(spark, [(1, None, "/l/a.csv"), (2, None, "/l/a.csv"), (3, None, "/l/b.csv")])
    stages.bronze_load(lh, {"bronze_t": landed})
    files = spark.createDataFrame([("/l/a.csv",), ("/l/missing.csv",)], "source_file string")
    report = stages.bronze_load(lh, {"bronze_t": landed}, force_files={"bronze_t": files}).first()
    assert (report.files_added, report.rows_added) == (0, 0)
    assert lh.read("bronze_t").where("source_file = '/l/a.csv'").count() == 4
    assert lh.read("bronze_t").count() == 5
    assert lh.read("load_history").where("source_file = '/l/a.csv'").count() == 2
