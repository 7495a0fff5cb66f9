"""Approximate queries stay inside their stated error bounds (checked against exact answers)."""

import pytest
from pyspark.sql import functions as F

from linkpulse import jobs
from linkpulse.operators.messages import accepted_messages
from linkpulse.operators.windows import window_counts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _exact_distinct(spark, tables, col):
    """Exact distinct non-null values of ``col`` per link."""
    acc = accepted_messages(jobs.messages(spark, tables), ["short_id", col])
    return {r.short_id: r.n for r in acc.groupBy("short_id").agg(F.countDistinct(col).alias("n")).collect()}


def test_unique_visitors_within_ten_percent(spark, tables):
    exact = _exact_distinct(spark, tables, "ip_address")
    got = {r.short_id: r.visitors for r in jobs.approx_unique_visitors(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for link, n in exact.items():
        assert (got[link] == 0) if n == 0 else abs(got[link] - n) <= 0.1 * n, link


def test_distinct_referers_within_ten_percent(spark, tables):
    exact = _exact_distinct(spark, tables, "referer")
    got = {r.short_id: r.referers for r in jobs.approx_distinct_referers_per_link(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for link, n in exact.items():
        assert (got[link] == 0) if n == 0 else abs(got[link] - n) <= 0.1 * n, link


def test_top_referers_bounds(spark, tables):
    acc = accepted_messages(jobs.messages(spark, tables), ["referer"])
    total = acc.count()
    exact = {r.referer: r["count"] for r in acc.where("referer is not null").groupBy("referer").count().collect()}
    got = {r.referer: r.clicks for r in jobs.approx_top_referers(spark, tables).collect()}
    for ref, f in exact.items():
        if f >= 0.01 * total:
            assert ref in got
        if f < 0.005 * total:
            assert ref not in got
    for ref, est in got.items():
        assert abs(est - exact[ref]) <= 0.001 * total


def test_window_count_quantiles_rank_error(spark, tables):
    counts = {}
    for r in window_counts(jobs.messages(spark, tables)).collect():
        counts.setdefault(r.short_id, []).append(r["count"])
    got = {r.short_id: r for r in jobs.approx_window_count_quantiles(spark, tables).collect()}
    assert got.keys() == counts.keys()
    for link, values in counts.items():
        row = got[link]
        assert row.windows == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            assert sum(x <= v for x in values) / len(values) >= q - 0.01
            assert sum(x < v for x in values) / len(values) <= q + 0.01
