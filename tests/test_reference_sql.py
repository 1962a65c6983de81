"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from eventflow.plans import post_jobs, record_jobs, text_jobs, topic_jobs
from eventflow.streaming import jobs as stream_jobs
from tests.oracle_util import assert_same, duck

CASES = [
    (text_jobs.sliding_token_counts_job, text_jobs.SLIDING_TOKEN_COUNTS_SQL),
    (topic_jobs.consumer_lag_job, topic_jobs.CONSUMER_LAG_SQL),
    (text_jobs.sort_desc_job, text_jobs.SORT_DESC_SQL),
    (text_jobs.batch_sql_job, text_jobs.BATCH_SQL_SQL),
    (topic_jobs.message_text_job, topic_jobs.MESSAGE_TEXT_SQL),
    (topic_jobs.message_values_job, topic_jobs.MESSAGE_VALUES_SQL),
    (topic_jobs.dedupe_messages_job, topic_jobs.DEDUPE_MESSAGES_SQL),
    (record_jobs.unframe_messages_job, record_jobs.UNFRAME_MESSAGES_SQL),
    (record_jobs.record_version_mix_job, record_jobs.RECORD_VERSION_MIX_SQL),
    (record_jobs.surrogate_key_job, record_jobs.SURROGATE_KEY_SQL),
    (post_jobs.text_to_bytes_job, post_jobs.TEXT_TO_BYTES_SQL),
    (stream_jobs.token_report_job, stream_jobs.TOKEN_REPORT_SQL),
    (stream_jobs.token_report_totals_job, stream_jobs.TOKEN_REPORT_TOTALS_SQL),
    (stream_jobs.batch_preview_job, stream_jobs.BATCH_PREVIEW_SQL),
    (stream_jobs.cumulative_token_counts_job, stream_jobs.CUMULATIVE_TOKEN_COUNTS_SQL),
    (stream_jobs.isolate_errors_job, stream_jobs.ISOLATE_ERRORS_SQL),
    (stream_jobs.resume_stream_job, stream_jobs.RESUME_STREAM_SQL),
    (stream_jobs.stream_dedupe_job, stream_jobs.STREAM_DEDUPE_SQL),
    (stream_jobs.topic_drain_job, stream_jobs.TOPIC_DRAIN_SQL),
    (stream_jobs.topic_stream_job, stream_jobs.TOPIC_STREAM_SQL),
    (stream_jobs.line_source_job, stream_jobs.LINE_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)
