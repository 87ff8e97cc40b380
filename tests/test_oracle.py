"""Every query with a SQL statement of its result, checked against DuckDB on real tables."""

from __future__ import annotations

import pytest

from eventkeel.plans import  streams, text, weather
from tests.compare import assert_same, duck

STREAM_CASES = {
    "stream_batch_count": (streams.stream_batch_count, streams.EVENT_BATCH_COUNTS_ORACLE_SQL),
    "stream_event_type_counts": (streams.stream_event_type_counts, streams.LAST_BATCH_COUNTS_ORACLE_SQL),
    "job_stream_event_time_counts": (streams.job_stream_event_time_counts, streams.EVENT_HOURS_ORACLE_SQL),
    "job_stream_clean_topic": (streams.job_stream_clean_topic, streams.CLEAN_TOPIC_ORACLE_SQL),
    "stream_fan_out": (streams.stream_fan_out, streams.FAN_OUT_ORACLE_SQL),
    "stream_line_source": (streams.stream_line_source, streams.LINE_SOURCE_ORACLE_SQL),
    "stream_micro_batch": (streams.stream_micro_batch, streams.MICRO_BATCH_ORACLE_SQL),
    "stream_preview": (streams.stream_preview, streams.PREVIEW_ORACLE_SQL),
    "stream_rejects_by_reason": (streams.stream_rejects_by_reason, streams.BATCH_REJECTS_ORACLE_SQL),
    "stream_running_event_counts": (streams.stream_running_event_counts, streams.RUNNING_EVENT_COUNTS_ORACLE_SQL),
    "stream_running_word_counts": (streams.stream_running_word_counts, streams.RUNNING_WORD_COUNTS_ORACLE_SQL),
    "stream_topic_source": (streams.stream_topic_source, streams.TOPIC_SOURCE_ORACLE_SQL),
    "job_stream_word_count": (streams.job_stream_word_count, streams.STREAM_WORD_COUNT_ORACLE_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_query_matches_oracle(spark, odd, name):
    job, sql = STREAM_CASES[name]
    assert_same(job(spark, odd), duck(odd), sql)
