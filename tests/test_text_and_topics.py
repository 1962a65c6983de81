import pytest

from eventflow.plans import registry, text_jobs, topic_jobs
from tests.oracle_util import assert_same, duck

CASES = [
    (text_jobs.token_counts_job, text_jobs.TOKEN_COUNTS_SQL),
    (text_jobs.tokenize_job, text_jobs.TOKENIZE_SQL),
    (text_jobs.token_counts_by_partition_job, text_jobs.TOKEN_COUNTS_BY_PARTITION_SQL),
    (text_jobs.filter_equals_job, text_jobs.FILTER_EQUALS_SQL),
    (text_jobs.global_sum_job, text_jobs.GLOBAL_SUM_SQL),
    (text_jobs.interval_counts_job, text_jobs.INTERVAL_COUNTS_SQL),
    (text_jobs.line_length_stats_job, text_jobs.LINE_LENGTH_STATS_SQL),
    (topic_jobs.offset_gaps_job, topic_jobs.OFFSET_GAPS_SQL),
    (topic_jobs.partition_offset_summary_job, topic_jobs.PARTITION_OFFSET_SUMMARY_SQL),
    (topic_jobs.late_messages_job, topic_jobs.LATE_MESSAGES_SQL),
    (topic_jobs.message_rate_per_minute_job, topic_jobs.MESSAGE_RATE_PER_MINUTE_SQL),
    (topic_jobs.replayed_rows_job, topic_jobs.REPLAYED_ROWS_SQL),
    (topic_jobs.topic_scan_job, topic_jobs.TOPIC_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


def test_latest_schema(spark, small):
    from eventflow.plans import record_jobs
    assert_same(record_jobs.latest_schema_job(spark, small), duck(small), registry.LATEST_SCHEMA_SQL)


def test_odd_tables_token_counts(spark, data_root):
    import os
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(text_jobs.token_counts_job(spark, odd), duck(odd), text_jobs.TOKEN_COUNTS_SQL)
