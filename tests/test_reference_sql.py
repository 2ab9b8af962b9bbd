"""Each job with a DuckDB statement of its result must agree with it row for row."""

import pytest

from conftest import duck, norm
from tillstream.streaming import jobs as stream_jobs
from tillstream.streaming import summaries as stream_summaries

STREAM_CASES = [
    (stream_jobs.stream_brand_summary, stream_summaries.STREAM_BRAND_SUMMARY_SQL),
    (stream_jobs.stream_brand_summary_with_grace, stream_summaries.STREAM_BRAND_SUMMARY_WITH_GRACE_SQL),
    (stream_jobs.stream_brand_summary_per_key_close, stream_summaries.STREAM_BRAND_SUMMARY_PER_KEY_CLOSE_SQL),
    (stream_jobs.stream_category_payment_summary, stream_summaries.STREAM_CATEGORY_PAYMENT_SUMMARY_SQL),
    (stream_jobs.stream_minute_summary, stream_summaries.STREAM_MINUTE_SUMMARY_SQL),
    (stream_jobs.stream_category_hourly_revenue, stream_summaries.STREAM_CATEGORY_HOURLY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_sql(spark, data_root, job, sql):
    tables_dir = f"{data_root}/sf0.001"
    got = norm(job(spark, tables_dir).collect())
    expected = norm(duck(tables_dir).sql(sql).fetchall())
    assert got == expected
