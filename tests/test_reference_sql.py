"""Every job with reference SQL returns the same rows as that SQL run on DuckDB.

Run on the smallest sample and on the odd sample (nulls, repeated rows and
repeated keys). Rows are compared as multisets.
"""

from __future__ import annotations

import pytest

from helpers import bag, duck
from quizlake.plans import governed, pipeline, quiz, reports

# Jobs that write tables or run streams: checked on one sample only.
STAGE_CASES = [
    (pipeline.replace_table, reports.CLEAN_USERS_SQL),
    (pipeline.clustered_write, reports.FACT_ATTEMPT_SQL),
    (pipeline.silver_clean_job, pipeline.SILVER_CLEAN_SQL),
    (pipeline.gold_model_job, reports.DOMAIN_ROLLUP_SQL),
    (pipeline.governance_apply_job, pipeline.GOVERNANCE_APPLY_SQL),
    (pipeline.stream_attempts, "SELECT * FROM app_answers"),
    (pipeline.live_metrics_refresh_job, pipeline.LIVE_DOMAIN_ACCURACY_SQL),
    (pipeline.fact_attempt_job, reports.FACT_ATTEMPT_SQL),
    (pipeline.user_domain_accuracy_job, reports.USER_DOMAIN_ACCURACY_SQL),
    (pipeline.app_question_bank_job, reports.APP_QUESTION_BANK_SQL),
    (pipeline.replace_policy_job, governed.REPLACE_BY_KEY_SQL),
    (pipeline.update_policy_job, governed.UPDATE_WHERE_SQL),
    (pipeline.expect_or_drop_job, quiz.GATE_SQL),
    (pipeline.all_attempts_view_job, reports.ALL_ATTEMPTS_SQL),
    (pipeline.domain_summary_view_job, reports.DOMAIN_SUMMARY_SQL),
    (pipeline.hard_questions_view_job, reports.HARD_QUESTIONS_SQL),
    (pipeline.region_summary_view_job, governed.REGION_SUMMARY_SQL),
    (pipeline.attempt_enriched_view_job, governed.ATTEMPT_ENRICHED_SQL),
]


def _check(spark, folder, job, sql):
    expected = bag(duck(folder).execute(sql).fetchall())
    got = bag(job(spark, folder).collect())
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{job.__name__}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")


@pytest.mark.parametrize("job,sql", STAGE_CASES, ids=[j.__name__ for j, _ in STAGE_CASES])
def test_stage_matches_reference(spark, odd_dir, job, sql):
    _check(spark, odd_dir, job, sql)
