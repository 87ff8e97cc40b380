"""Physical plans: pushed filters, pruned columns, broadcast dimensions, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventkeel.plans import kv, messages, text, weather, wide


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_typed_projection_reads_one_column(spark, sf001):
    assert "ReadSchema: struct<temperature:double>" in plan(weather.project_typed(spark, sf001))


def test_max_row_is_a_top_one(spark, sf001):
    assert "TakeOrderedAndProject" in plan(kv.agg_max_row(spark, sf001))


@pytest.mark.parametrize("job", [
    wide.agg_count, wide.job_store_activity, wide.clustering_order,
    text.agg_count_by_key, text.approx_frequent_words, messages.json_decode,
    messages.message_rejects, messages.time_uuid, weather.job_station_stats, weather.approx_temperature_quantiles,
])
def test_no_python_in_the_plan(spark, sf001, job):
    text_plan = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text_plan and "ArrowEvalPython" not in text_plan
