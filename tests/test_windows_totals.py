"""Window histograms and totals: the golden scenario, and properties against a replay model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from pyspark.sql import functions as F

from linkpulse.operators import messages as message_ops
from linkpulse.operators.totals import totals_from_cells, totals_to_json
from linkpulse.operators.windows import cells_from_clicks, window_aggregates_json, window_histograms, windowed_clicks

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CLICK_SCHEMA = "short_id string, timestamp timestamp, country string, referer string"

GOLDEN = [
    ("a", 0, "IN", "x"), ("a", 4000, "IN", "x"), ("a", 9999, "US", "y"),
    ("a", 10000, "IN", "x"),
    ("a", 31000, "IN", "y"), ("a", 32000, "IN", "y"), ("a", 33000, "IN", None),
    ("b", 5000, "IN", None),
    ("c", 12000, "IN", ""), ("c", 13000, "US", "X"), ("c", 14000, "IN", "x"), ("c", 14000, "IN", "x"),
]


def clicks_df(spark, rows):
    data = [(s, EPOCH + dt.timedelta(milliseconds=ms), c, r) for s, ms, c, r in rows]
    return spark.createDataFrame(data, CLICK_SCHEMA)


def cells(spark, rows):
    return cells_from_clicks(clicks_df(spark, rows), time_col="timestamp")


def test_golden_windows(spark):
    out = window_aggregates_json(window_histograms(cells(spark, GOLDEN)))
    got = {(r.short_id, int((r.window_start - EPOCH.replace(tzinfo=None)).total_seconds())
            if r.window_start.tzinfo is None else int((r.window_start - EPOCH).total_seconds())):
           (r["count"], r.countries, r.referers) for r in out.collect()}
    assert got == {
        ("a", 0): (3, '{"IN":2,"US":1}', '{"x":2,"y":1}'),
        ("a", 10): (1, '{"IN":1}', '{"x":1}'),
        ("a", 30): (3, '{"IN":3}', '{}'),
        ("b", 0): (1, '{"IN":1}', '{}'),
        ("c", 10): (4, '{"IN":3,"US":1}', '{"":1,"X":1,"x":2}'),
    }


def test_golden_totals_overwrite(spark):
    got = {r.short_id: (r["count"], r.countries, r.referers)
           for r in totals_to_json(totals_from_cells(cells(spark, GOLDEN))).collect()}
    assert got == {
        "a": (7, '{"IN":3,"US":1}', '{"x":1,"y":1}'),
        "b": (1, '{"IN":1}', '{}'),
        "c": (4, '{"IN":3,"US":1}', '{"":1,"X":1,"x":2}'),
    }


def test_golden_totals_add_with_label(spark):
    out = totals_from_cells(cells(spark, GOLDEN), merge="add", null_key="(none)")
    got = {r.short_id: (r["count"], r.countries, r.referers) for r in totals_to_json(out).collect()}
    assert got == {
        "a": (7, '{"IN":6,"US":1}', '{"(none)":1,"x":3,"y":3}'),
        "b": (1, '{"IN":1}', '{"(none)":1}'),
        "c": (4, '{"IN":3,"US":1}', '{"":1,"X":1,"x":2}'),
    }


def test_previous_totals_are_older_than_every_window(spark):
    previous = spark.createDataFrame(
        [("a", 10, {"IN": 9, "FR": 2}, {"x": 5, "old": 1}), ("z", 3, {}, {})],
        "short_id string, count bigint, countries map<string,bigint>, referers map<string,bigint>")
    out = totals_from_cells(cells(spark, GOLDEN), previous=previous)
    got = {r.short_id: (r["count"], r.countries, r.referers) for r in totals_to_json(out).collect()}
    assert got["a"] == (17, '{"FR":2,"IN":3,"US":1}', '{"old":1,"x":1,"y":1}')
    assert got["z"] == (3, "{}", "{}")
    assert got["b"] == (1, '{"IN":1}', '{}')


click_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B"]),
              st.integers(min_value=0, max_value=60_000),
              st.sampled_from(["IN", "US"]),
              st.sampled_from([None, "", "x", "X", " x", "(none)", "é"])),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=click_rows)
def test_totals_match_replay_model(spark, rows):
    c = cells(spark, rows)
    model_clicks = [{"short_id": s, "ts": ms * 1000, "country": co, "referer": r} for s, ms, co, r in rows]
    for merge, label in [("overwrite", None), ("add", "(none)"), ("overwrite", "(none)")]:
        want = model.totals(model_clicks, merge=merge, null_key=label)
        got = {r.short_id: (r["count"], dict(r.countries), dict(r.referers))
               for r in totals_from_cells(c, merge=merge, null_key=label).collect()}
        assert got == want, (merge, label)
        if merge == "add":
            for count, cmap, rmap in got.values():
                assert sum(cmap.values()) == count and sum(rmap.values()) == count


def test_added_referers_leave_out_blanked_windows(spark):
    # Made-up clicks: the second window holds a null referer, so its map is empty.
    got = totals_from_cells(cells(spark, [("a", 0, "IN", "x"), ("a", 20_000, "IN", "x"), ("a", 20_001, "IN", None)]), merge="add")
    assert [(r["count"], r.referers) for r in got.collect()] == [(3, {"x": 1})]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=click_rows, cut=st.integers(min_value=0, max_value=6).map(lambda k: k * 10_000))
def test_merging_in_two_steps_equals_merging_all(spark, rows, cut):
    first = [r for r in rows if r[1] < cut]
    second = [r for r in rows if r[1] >= cut]
    all_at_once = {r.short_id: (r["count"], dict(r.countries), dict(r.referers))
                   for r in totals_from_cells(cells(spark, rows)).collect()}
    step = totals_from_cells(cells(spark, first)) if first else None
    if second:
        step = totals_from_cells(cells(spark, second), previous=step)
    stepwise = {r.short_id: (r["count"], dict(r.countries), dict(r.referers)) for r in step.collect()}
    # The cut lies on a window edge, so no window is split between the two steps.
    assert stepwise == all_at_once


def test_rows_of_a_task_do_not_grow_with_the_archive(spark, monkeypatch):
    monkeypatch.setattr(message_ops, "ROWS_PER_TASK", 10)
    # Clicks made up for the test, each in a window of its own.
    archive = spark.range(2000).select(F.lit(0).alias("topic_partition"), F.col("id").alias("topic_offset"),
                                       F.timestamp_seconds(F.col("id") * 10).alias("event_ts"), F.lit("a").alias("msg_key"),
                                       F.lit('{"short_id":"a"}').alias("value"))
    tasks = windowed_clicks(archive).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 2000
    assert max(r["count"] for r in tasks) <= 50
