"""Batch jobs: rerun identity, fan-out agreement, takeover merge vs. replay model, daily runs, staging."""

import datetime as dt
import json
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from linkpulse import jobs
from linkpulse.functions.ids import CLICK_ID_NAMESPACE
from linkpulse.operators.reports import visitor_sessions
from linkpulse.operators.totals import totals_to_json
from linkpulse.plans import batch
from linkpulse.schemas import MESSAGE_SCHEMA
from linkpulse.session import checkpoint_root
from linkpulse.sinks.tables import read_table, version_path


def _totals(df):
    return {r.short_id: (r["count"], dict(r.countries), dict(r.referers)) for r in df.collect()}


def _model_clicks(tables):
    rows = pq.read_table(f"{tables}/click_messages.parquet").to_pylist()
    out = []
    for c in model.accepted(rows):
        ts = c["event_ts"]
        out.append({"short_id": c["short_id"], "ts": int(ts.timestamp()) * 1_000_000 + ts.microsecond,
                    "country": "IN", "referer": c["referer"], "pos": (c["topic_partition"], c["topic_offset"])})
    return out


def _model_snapshot(tables):
    return {r["short_id"]: (r["count"], json.loads(r["countries"]), json.loads(r["referers"]))
            for r in pq.read_table(f"{tables}/totals_snapshot.parquet").to_pylist()}


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_backfill_matches_model_and_reruns_identically(spark, odd, scratch):
    messages = jobs.messages(spark, odd)
    first = batch.run_backfill(spark, messages, f"{scratch}/one")
    second = batch.run_backfill(spark, messages, f"{scratch}/two")
    assert _totals(first) == _totals(second) == model.totals(_model_clicks(odd))
    log_one = {tuple(r) for r in batch.read_click_log(spark, f"{scratch}/one/messages").collect()}
    log_two = {tuple(r) for r in batch.read_click_log(spark, f"{scratch}/two/messages").collect()}
    assert log_one == log_two
    positions = {(r[0], r[1]) for r in log_one}
    assert len(positions) == len(log_one) == len(_model_clicks(odd))
    for row in log_one:
        assert row[4] == str(uuid.uuid3(CLICK_ID_NAMESPACE, f"click_events:{row[0]}:{row[1]}"))
    quarantined = sorted(map(tuple, batch.read_quarantine(spark, f"{scratch}/one/messages").collect()))
    assert quarantined == sorted(map(tuple, jobs.message_quarantine(spark, odd).collect()))


def test_fan_out_log_rows_equal_window_clicks(spark, odd, scratch):
    out = batch.run_fan_out(spark, jobs.messages(spark, odd), scratch)
    per_link = {}
    for c in _model_clicks(odd):
        per_link[c["short_id"]] = per_link.get(c["short_id"], 0) + 1
    got = {r.short_id: (r.log_rows, r.window_clicks) for r in out.collect()}
    assert got == {k: (v, v) for k, v in per_link.items()}


def test_takeover_merge_matches_replay_model(spark, odd, scratch):
    got = _totals(batch.run_takeover_merge(spark, jobs.messages(spark, odd), jobs.snapshot(spark, odd), scratch))
    assert got == model.totals(_model_clicks(odd), previous=_model_snapshot(odd))


def test_daily_runs_equal_one_batch_and_reruns_change_nothing(spark, odd, scratch):
    messages, snap = jobs.messages(spark, odd), jobs.snapshot(spark, odd)
    daily = batch.run_daily_merges(spark, messages, snap, f"{scratch}/daily", rerun_days=2)
    once = batch.run_takeover_merge(spark, messages, snap, f"{scratch}/once")
    assert _totals(daily) == _totals(once)


def test_staging_upsert_is_replay_safe(spark, odd, scratch):
    messages, snap = jobs.messages(spark, odd), jobs.snapshot(spark, odd)
    staged = batch.run_staged_upsert(spark, messages, snap, scratch, replays=3)
    merged = totals_to_json(batch.run_takeover_merge(spark, messages, snap, f"{scratch}/m"))
    touched = {c["short_id"] for c in _model_clicks(odd)}
    staged_rows = {tuple(r) for r in staged.collect()}
    assert {r[0] for r in staged_rows} == touched
    assert staged_rows <= {tuple(r) for r in merged.collect()}
    def parsed(rows):
        # Untouched rows keep their stored text layout, so compare parsed maps.
        return {(r[0], r[1], tuple(sorted(json.loads(r[2]).items())), tuple(sorted(json.loads(r[3]).items())))
                for r in rows}

    versions = [parsed(read_table(spark, version_path(f"{scratch}/target", v)).collect()) for v in (1, 2, 3)]
    assert versions[0] == versions[1] == versions[2] == parsed(merged.collect())


def test_strict_policy_stops_at_a_rejected_message(spark, data_dir):
    with pytest.raises(Exception, match="rejected click message"):
        batch.strict_accepted(jobs.messages(spark, f"{data_dir}/sf0.001")).collect()


def test_strict_policy_passes_clean_input(spark, data_dir):
    messages = jobs.messages(spark, f"{data_dir}/sf0.001")
    clean = messages.join(jobs.rejected_positions(spark, f"{data_dir}/sf0.001"),
                          ["topic_partition", "topic_offset"], "left_anti")
    assert batch.strict_accepted(clean).count() == jobs.decode_messages(spark, f"{data_dir}/sf0.001").count()


def test_stop_points_agree_with_the_strict_policy(spark, odd):
    # A partition holding only the messages before its stop point decodes
    # cleanly under the strict policy, and yields exactly accepted_before clicks.
    messages = jobs.messages(spark, odd)
    stops = jobs.strict_stop_points(spark, odd).collect()
    assert stops
    for r in stops:
        part = messages.where((F.col("topic_partition") == r.topic_partition) & (F.col("topic_offset") < r.stop_offset))
        assert batch.strict_accepted(part).count() == r.accepted_before


def test_rerun_of_an_ingest_leaves_no_old_days(spark, scratch):
    # Made-up messages on two days; the second run holds only the second day.
    rows = [(0, k, dt.datetime(2026, 3, 2 + k, 12), None, '{"short_id":"a"}') for k in range(2)]
    for part in (rows, rows[1:]):
        paths = batch.ingest_clicks(spark, spark.createDataFrame(part, MESSAGE_SCHEMA), scratch)
    assert batch.read_click_log(spark, paths["click_log"]).count() == 1


def test_unreadable_totals_are_reported_and_not_loaded(spark, scratch):
    stored = spark.createDataFrame([("a", 5, "{}", '{"x":1}'), ("b", 500, "{}", "not json")],
                                   "short_id string, count bigint, countries string, referers string")
    with pytest.warns(UserWarning, match="1 rows"):
        loaded = batch.take_over_totals(stored, scratch)
    assert [r.short_id for r in loaded.collect()] == ["a"]
    assert [r.short_id for r in read_table(spark, f"{scratch}/invalid_totals").collect()] == ["b"]


def test_weekly_backfills_add_up_to_the_history(spark, odd):
    weeks = jobs.click_log_day_backfill(spark, odd).collect()
    assert all(r.first_day.weekday() == 0 for r in weeks)
    counts, maps = {}, {}
    for r in sorted(weeks, key=lambda r: r.first_day):
        counts[r.short_id] = counts.get(r.short_id, 0) + r["count"]
        maps.setdefault(r.short_id, {}).update(r.referers)
    whole = jobs.totals_from_click_history(spark, odd).collect()
    assert counts == {r.short_id: r["count"] for r in whole}
    assert maps == {r.short_id: dict(r.referers) for r in whole}


def test_a_cluster_needs_a_shared_folder():
    unset = SimpleNamespace(conf=SimpleNamespace(get=lambda *a: None),
                            sparkContext=SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(unset)


def test_forwarded_addresses_equal_the_model(spark, odd):
    got = {(r.topic_partition, r.topic_offset): r.x_forwarded_for for r in jobs.enrich_forwarded_for(spark, odd).collect()}
    rows = model.accepted(pq.read_table(f"{odd}/click_messages.parquet").to_pylist())
    assert got == {(c["topic_partition"], c["topic_offset"]): c["x_forwarded_for"] for c in rows}
    assert any(got.values()) and not all(got.values())


def test_empty_click_history_gives_no_weeks(spark, odd, scratch):
    weeks = batch.run_weekly_backfills(spark, jobs.history(spark, odd).where("false"), scratch)
    assert weeks.collect() == [] and weeks.columns == ["first_day", *batch.TOTALS_COLUMNS]


def test_a_visit_ends_after_more_than_the_pause(spark):
    # Made-up clicks of one address; the pauses last 30 minutes, then a microsecond longer, then cross several hours of clicks.
    start, pause = dt.datetime(2026, 3, 2, 10, 50), dt.timedelta(minutes=30)
    times = [start, start + pause, start + 2 * pause + dt.timedelta(microseconds=1)]
    times += [times[-1] + k * dt.timedelta(minutes=29) for k in range(1, 9)]
    rows = [(0, k, t, None, '{"short_id":"%s","ip_address":"192.0.2.1"}' % "ab"[k % 2]) for k, t in enumerate(times)]
    visits = visitor_sessions(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.clicks, r.links) for r in visits] == [(times[0], times[1], 2, 2), (times[2], times[-1], 9, 2)]


def test_click_ids_are_computed_outside_the_condition(spark):
    # Made-up messages; the second is rejected and the third has no offset.
    rows = [(0, 1, dt.datetime(2026, 3, 2), None, '{"short_id":"a"}'), (0, 2, dt.datetime(2026, 3, 2), None, "{}"), (0, None, dt.datetime(2026, 3, 2), None, '{"short_id":"a"}')]
    classified = batch.classified_rows(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    want = {1: str(uuid.uuid3(CLICK_ID_NAMESPACE, "click_events:0:1")), 2: None, None: str(uuid.uuid3(CLICK_ID_NAMESPACE, "click_events:0"))}
    assert {r.topic_offset: r.id for r in classified.collect()} == want
    conditions = classified._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "THEN id#" in conditions and "md5" not in conditions
