"""From landed CSV texts to the weakest-domain report."""

from __future__ import annotations

import csv
import io

import duckdb
import pytest

from helpers import bag, duck
from quizlake.plans import pipeline, reports, stages
from quizlake.session import new_work_dir
from quizlake.sources.catalog import Lakehouse
from quizlake.sources.inputs import INPUT_SCHEMAS


def parsed_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """Questions and answers parsed one by one from the landed texts, beside the other tables."""
    con = duck(folder)
    files = con.execute("SELECT source_file, table_name, content FROM landing_files").fetchall()
    for name, table in (("question_bank", "bronze_questions"), ("attempt_log", "bronze_attempts")):
        columns = [c.split() for c in INPUT_SCHEMAS[name].split(", ")]
        rows = [[{**record, "source_file": path}.get(c) or None for c, _ in columns]
                for path, kind, content in files if kind == table
                for record in csv.DictReader(io.StringIO(content, newline=""))]
        con.execute(f"DROP VIEW {name}")
        con.execute(f"CREATE TABLE {name} ({INPUT_SCHEMAS[name]})")
        con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})", rows)
    return con


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_report_matches_texts_parsed_one_by_one(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    expected = bag(parsed_tables(folder).execute(reports.DOMAINS_WEAKEST_FIRST_SQL).fetchall())
    assert bag(pipeline.csv_to_report(spark, folder).collect()) == expected


# Landed files made up for the tests below.
FILES = {
    "users/users_1.csv": "user_id,email\n1,a@x.example\n",
    "users/users_2.csv": "phone,email,user_id\n+1 555,b@x.example,2\n",
    "questions/questions_full_1.csv": 'domain,question_id,question\n"a, b",7,"say ""hi""\nthere"\n',
    "attempts/attempts_1.csv": "attempt_id,user_id,question_id,is_correct\n1,1,7,1\n2,2,7,\n",
    "access/access_control.csv": "principal_email,allowed_region,pii_access\na@x.example,ALL,1\n",
}


def test_one_call_from_a_folder_and_a_rerun_adds_nothing(spark, tmp_path):
    for path, text in FILES.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
    lh = Lakehouse.for_run(spark, "csv")
    files = str(tmp_path)
    first = [tuple(r) for r in stages.csv_to_report(lh, files, "a@x.example").collect()]
    assert first == [("a, b", 2, 1, 100.0, 1)]
    assert lh.read("bronze_questions").first().question == 'say "hi"\nthere'
    assert {(r.user_id, r.phone) for r in lh.read("bronze_users").collect()} == {(1, None), (2, "+1 555")}
    assert all(r.files_added == r.rows_added == 0 for r in stages.load_csv(lh, files).collect())


def test_records_that_do_not_fit_their_header_or_type_fail(spark):
    lh = Lakehouse.for_run(spark, "csv")
    for content in ("user_id,email\n1\n", "user_id,email\nx,a@x.example\n"):
        files = spark.createDataFrame([("f", "bronze_users", content)], "source_file string, table_name string, content string")
        with pytest.raises(Exception, match="fields, its header|CAST_INVALID_INPUT"):
            stages.load_csv(lh, files)
        assert lh.read("load_history").isEmpty()


def test_streamed_files_match_columns_by_name_and_refuse_bad_text(spark, tmp_path):
    lh, checkpoint = Lakehouse.for_run(spark, "csv"), new_work_dir(spark, "checkpoint")
    drain = lambda: stages.stream_landing_folder(lh, "a", str(tmp_path), "a_*.csv", {"n": "int", "t": "string"}, checkpoint)
    (tmp_path / "a_1.csv").write_text("n,t\n1,x\n")
    (tmp_path / "a_2.csv").write_text("t,other,n\ny,0,2\n")
    (tmp_path / "b_1.csv").write_text("n,t\n9,z\n")
    drain()
    assert {(r.n, r.t) for r in drain().collect()} == {(1, "x"), (2, "y")}
    (tmp_path / "a_3.csv").write_text("n,t\nxx,z\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        drain()
    assert lh.read("a").count() == 2
