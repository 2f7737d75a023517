"""Answers from stored summaries against the session log itself."""

import bisect
import glob

import pytest

from gatelens.operators import usage_store as U
from gatelens.sources.tables import read_table

DURATIONS = """
SELECT lower(rtrim(protocol, ' ')), (epoch_us(date_end) - epoch_us(date_start)) // 1000000
FROM (SELECT DISTINCT id, protocol, date_start, date_end FROM session_log)
WHERE date_end IS NOT NULL AND date_start >= TIMESTAMPTZ '{} 00:00:00+00' AND date_start < TIMESTAMPTZ '{} 00:00:00+00'
"""
CUBE = """
SELECT org_id, lower(rtrim(protocol, ' ')) AS p, CAST(date_trunc('month', date_start AT TIME ZONE 'UTC') AS DATE) AS m,
       count(DISTINCT id), count(DISTINCT lower(rtrim("user", ' '))) FROM session_log GROUP BY CUBE (org_id, p, m)
"""


def test_no_sessions(spark, sf001):
    none = read_table(spark, sf001, "session_log").limit(0)
    assert U.usage_cube(U.usage_summaries(none)).count() == 0
    assert U.duration_quantiles(U.duration_summaries(none), "2024-01-01", "2024-12-31").count() == 0
