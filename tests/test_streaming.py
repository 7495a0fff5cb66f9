"""The streaming click job: restarts, replayed batches and split windows give the batch results."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkpulse import jobs
from linkpulse.operators.messages import at_ingest_time
from linkpulse.operators.windows import window_aggregates, window_aggregates_json
from linkpulse.schemas import MESSAGE_SCHEMA
from linkpulse.sinks import read_upserted, upsert_batch
from linkpulse.sinks.tables import staged_rows
from linkpulse.sources import read_message_stream
from linkpulse.streaming import ClickStreamJob, run, start_event_time_windows
from linkpulse.streaming.first_seen import first_seen


class InjectedFailure(RuntimeError):
    pass


def _run_chunks(spark, job, source, checkpoint, table, chunks):
    """Append the table in arrival-order chunks, running the stream to completion after each."""
    rows = table.num_rows
    bounds = [round(rows * k / chunks) for k in range(chunks + 1)]
    for k in range(chunks):
        pq.write_table(table.slice(bounds[k], bounds[k + 1] - bounds[k]), f"{source}/part-{k:03d}.parquet")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
        while True:
            try:
                job.run_available(stream, checkpoint)
                break
            except Exception as error:
                if "InjectedFailure" not in str(error):
                    raise


def _totals(df):
    return {r.short_id: (r["count"], dict(r.countries), dict(r.referers)) for r in df.collect()}


@pytest.fixture(scope="module")
def streamed(spark, data_dir, tmp_path_factory):
    tables = f"{data_dir}/odd"
    root = str(tmp_path_factory.mktemp("stream"))
    source = f"{root}/source"
    os.makedirs(source)
    failed = set()

    def fail_once(stage, batch_id):
        # Stop the job after the second batch of counts is written but before it is committed, once.
        if stage == "cells" and batch_id == 1 and batch_id not in failed:
            failed.add(batch_id)
            raise InjectedFailure("stopping between the two writes")

    job = ClickStreamJob(spark, f"{root}/out", totals_text=jobs.snapshot(spark, tables), on_stage=fail_once)
    table = pq.read_table(f"{tables}/click_messages.parquet")
    _run_chunks(spark, job, source, f"{root}/checkpoint", table, chunks=3)
    assert failed == {1}
    return tables, job


def test_totals_equal_the_batch_merge(spark, streamed, tmp_path):
    tables, job = streamed
    want = _totals(jobs.totals_takeover_merge(spark, tables))
    assert _totals(job.totals()) == want


def test_state_holds_every_key_of_the_totals(streamed):
    _, job = streamed
    sizes = {r.short_id: r.folded_keys + r.open_cells for r in job.state_size().collect()}
    totals = _totals(job.totals())
    assert sizes.keys() == totals.keys()
    assert all(sizes[link] >= len(countries) + len(referers) for link, (_, countries, referers) in totals.items())


def test_newest_staged_row_replaces_the_stored_one(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "short_id string, count long")
    table, got = str(tmp_path / "table"), []
    for batch_id, staged in enumerate((rows(("a", 2), ("c", 1)), rows(("a", 3)), rows(("c", 5)))):
        for _ in range(2):  # a replayed batch changes nothing
            upsert_batch(staged, table, batch_id, compact_every=2)
        got.append(sorted(map(tuple, read_upserted(rows(("a", 1), ("b", 7)), table).collect())))
    assert got == [[("a", 2), ("b", 7), ("c", 1)], [("a", 3), ("b", 7), ("c", 1)], [("a", 3), ("b", 7), ("c", 5)]]
    compacted = staged_rows(spark, table).groupBy("batch_id").count().collect()
    assert sorted(map(tuple, compacted)) == [(0, 1), (1, 1), (2, 1)]


def test_positions_pass_once_and_share_their_state(spark, tmp_path):
    # Made-up clicks; the last chunk repeats old positions, one of them twice, beside a new one.
    source, checkpoint, out = (str(tmp_path / name) for name in ("source", "checkpoint", "out"))
    for offsets in ([*range(100), 40_000], range(100, 900), [5, 40_000, 40_000, 899, 900]):
        rows = [(0, k, dt.datetime(2026, 3, 2), None, f"{k}") for k in offsets]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(source)
        seen = first_seen(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source))
        seen.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out, format="parquet").awaitTermination()
    got = spark.read.parquet(out)
    assert sorted((r.topic_offset, r.value) for r in got.collect()) == [(k, str(k)) for k in [*range(901), 40_000]]
    assert spark.read.format("statestore").load(checkpoint).count() == 2


def test_processing_time_gives_the_clicks_of_a_batch_one_window(spark, tmp_path):
    source, started = str(tmp_path / "source"), dt.datetime.now()
    job = ClickStreamJob(spark, str(tmp_path / "out"), click_time="processing")
    for first in (0, 10):
        rows = [(0, first + k, dt.datetime(2020, 1, 1), None, '{"short_id":"a","referer":"r%d"}' % (k % 2)) for k in range(10)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(source)
        job.run_available(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), str(tmp_path / "checkpoint"))
    clicks = job.click_log().groupBy("timestamp").agg(F.count("*").alias("n")).orderBy("timestamp").collect()
    assert [r.n for r in clicks] == [10, 10]
    assert all(started - dt.timedelta(seconds=1) <= r.timestamp <= dt.datetime.now() and r.timestamp.microsecond % 1000 == 0 for r in clicks)
    windows = {r.timestamp.replace(microsecond=0, second=r.timestamp.second // 10 * 10) for r in clicks}
    assert {r.window_start for r in job.window_aggregates().collect()} == windows
    total = job.totals().collect()[0]
    assert total["count"] == 20 and total.referers == ({"r0": 5, "r1": 5} if len(windows) == 2 else {"r0": 10, "r1": 10})


def test_a_batch_writes_the_counts_of_its_own_clicks(spark, tmp_path):
    # Made-up clicks, all in one window.
    source, job = str(tmp_path / "source"), ClickStreamJob(spark, str(tmp_path / "out"))
    for first in (0, 10):
        rows = [(0, first + k, dt.datetime(2026, 3, 2), None, '{"short_id":"a"}') for k in range(10)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(source)
        job.run_available(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), str(tmp_path / "checkpoint"))
    written = spark.read.parquet(job.cells_root).where("dim = 'country'")
    assert sorted((r.batch_id, r.n) for r in written.collect()) == [(0, 10), (1, 10)]
    assert [r.n for r in job.cells().collect()] == [20, 20]


def test_ingest_time_replaces_event_time_once_per_position(spark):
    at = lambda second: dt.datetime(2026, 3, 2, 12, 0, second)
    messages = spark.createDataFrame([(0, k, at(k), None, "{}") for k in range(3)], MESSAGE_SCHEMA)
    ingest = spark.createDataFrame([(0, 1, at(40)), (0, 1, at(40)), (0, 9, at(41))], "topic_partition long, topic_offset long, ingest_ts timestamp")
    assert [(r.topic_offset, r.event_ts) for r in at_ingest_time(messages, ingest).collect()] == [(1, at(40))]


def test_click_log_holds_each_accepted_position_once(spark, streamed):
    tables, job = streamed
    log = job.click_log()
    batch_log = jobs.click_log_ingest(spark, tables)
    assert log.count() == log.select("topic_partition", "topic_offset").distinct().count()
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, batch_log.collect()))


def test_quarantine_holds_each_rejected_position_once(spark, streamed):
    tables, job = streamed
    got = sorted(map(tuple, job.quarantine().collect()))
    want = sorted(map(tuple, jobs.message_quarantine(spark, tables).collect()))
    assert got == want


def test_window_aggregates_add_fragments_across_batches(spark, streamed):
    tables, job = streamed
    got = sorted(map(tuple, window_aggregates_json(job.window_aggregates()).collect()))
    want = sorted(map(tuple, window_aggregates_json(window_aggregates(jobs.messages(spark, tables))).collect()))
    assert got == want


def test_event_time_windows_drop_late_rows(spark, tmp_path):
    # Made-up messages: one link, seconds and referers as in a late-data scenario.
    def message(offset, second):
        return (0, offset, f"2026-03-02 00:00:{second:02d}", f'{{"short_id":"a","referer":"r{offset}"}}')

    files = [[(0, 1), (1, 2), (2, 14)], [(3, 9), (4, 21)], [(5, 22)], [(6, 3), (7, 59)]]
    source = tmp_path / "source"
    source.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for k, rows in enumerate(files):
        df = spark.createDataFrame([message(o, s) for o, s in rows], "p int, o bigint, t string, v string")
        df.select(F.col("p").alias("topic_partition"), F.col("o").alias("topic_offset"),
                  F.to_timestamp("t").alias("event_ts"), F.lit(None).cast("string").alias("msg_key"),
                  F.col("v").alias("value")).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(source))
        start_event_time_windows(stream, out, checkpoint, trigger={"availableNow": True}).awaitTermination()
    got = {(r.window_start.second, r["count"]) for r in spark.read.parquet(out).collect()}
    assert got == {(0, 3), (10, 1), (20, 2)}


def test_restart_goes_on_from_its_own_totals(spark, tmp_path):
    # Made-up clicks.  Between the runs the stored table is updated from the job's own totals.
    source = str(tmp_path / "source")
    stored = lambda n: spark.createDataFrame([("a", n, "{}", "{}")], "short_id string, count bigint, countries string, referers string")

    def run(first, last, count):
        rows = [(0, k, dt.datetime(2026, 3, 2, 12, 0, 30 - k), None, '{"short_id":"a"}') for k in range(first, last)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(source)
        job = ClickStreamJob(spark, str(tmp_path / "out"), totals_text=stored(count))
        job.run_available(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), str(tmp_path / "checkpoint"))
        return [r["count"] for r in job.totals().collect()]

    assert run(0, 2, 10) == [12]
    assert run(2, 3, 12) == [13]


def test_other_stores_get_the_clicks_and_totals_of_each_batch(spark, tmp_path):
    # Made-up clicks.  The first write of totals fails once, so its batch is replayed.
    source, clicks, totals = str(tmp_path / "source"), {}, {}
    seen = []

    def upsert(rows, batch_id):
        seen.append(batch_id)
        totals.update({r.short_id: r["count"] for r in rows.collect()})
        if len(seen) == 1:
            raise InjectedFailure("the store went away after its write")

    job = ClickStreamJob(spark, str(tmp_path / "out"), write_totals=upsert,
                         write_clicks=lambda rows, batch_id: clicks.update({r.id: r.short_id for r in rows.collect()}))
    for first, links in ((0, "aab"), (3, "a")):
        rows = [(0, first + k, dt.datetime(2026, 3, 2), None, f'{{"short_id":"{link}"}}') for k, link in enumerate(links)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(source)
        for _ in range(2):
            try:
                job.run_available(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), str(tmp_path / "checkpoint"))
            except Exception as error:
                assert "InjectedFailure" in str(error)
    assert seen == [0, 0, 1]
    assert sorted(clicks.values()) == ["a", "a", "a", "b"] and totals == {"a": 3, "b": 1}


def test_launched_job_can_stop_at_a_rejected_message(spark, tmp_path):
    source = str(tmp_path / "source")
    rows = [(0, k, dt.datetime(2026, 3, 2), None, value) for k, value in enumerate(['{"short_id":"a"}', "{}"])]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(source)

    def launch(name, *options):
        out = str(tmp_path / name)
        run.main(["--files", source, "--output", out, "--checkpoint", f"{out}-checkpoint", "--once", *options])
        return ClickStreamJob(spark, out)

    assert launch("lenient").click_log().count() == 1
    with pytest.raises(Exception, match=r"rejected click message at 0:1 \(null_key\)"):
        launch("strict", "--stop-at-rejected")


def test_a_large_batch_of_one_day_is_written_by_several_tasks(spark, tmp_path):
    # Clicks made up for the test, far apart in their partition but all on one day.
    spark.range(16).select(F.lit(0).alias("topic_partition"), (F.col("id") * 100_000).alias("topic_offset"),
                           F.timestamp_seconds(F.lit(0)).alias("event_ts"), F.lit("a").alias("msg_key"),
                           F.lit('{"short_id":"a"}').alias("value")).write.parquet(f"{tmp_path}/source")
    files = {}
    for name, limit in (("free", None), ("gathered", 1)):
        job = ClickStreamJob(spark, f"{tmp_path}/{name}", files_per_day=limit)
        job.run_available(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{tmp_path}/source"), f"{tmp_path}/{name}-checkpoint")
        assert job.click_log().count() == 16
        files[name] = len(job.click_log().inputFiles())
    assert files["gathered"] == 1 < files["free"]


def test_a_backlog_is_read_in_bounded_batches(spark, tmp_path):
    # Made-up clicks in four files, the last of which repeats the first.
    source = str(tmp_path / "source")
    for first in (0, 10, 20, 0):
        rows = [(0, first + k, dt.datetime(2026, 3, 2), None, '{"short_id":"a"}') for k in range(10)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job, checkpoint = ClickStreamJob(spark, str(tmp_path / "out")), str(tmp_path / "checkpoint")
    job.run_available(read_message_stream(spark, source, max_bytes_per_trigger=1), checkpoint)
    assert len([name for name in os.listdir(f"{checkpoint}/log/commits") if name.isdigit()]) >= 4
    assert [(r.short_id, r["count"]) for r in job.totals().collect()] == [("a", 30)]


def test_clicks_are_counted_at_recorded_times_and_logged_at_their_own(spark, tmp_path):
    # Made-up clicks, all in one window; three of them have recorded times, one twice, in two other windows.
    source, at = str(tmp_path / "source"), lambda second: dt.datetime(2026, 3, 2, 12, 0, second)
    spark.createDataFrame([(0, k, at(1), None, '{"short_id":"a"}') for k in range(5)], MESSAGE_SCHEMA).write.parquet(source)
    ingest = spark.createDataFrame([(0, 0, at(20)), (0, 2, at(21)), (0, 2, at(21)), (0, 4, at(30)), (0, 9, at(30)), (1, 1, at(30))],
                                   "topic_partition long, topic_offset long, ingest_ts timestamp")
    job = ClickStreamJob(spark, str(tmp_path / "out"), ingest=ingest)
    job.run_available(read_message_stream(spark, source), str(tmp_path / "checkpoint"))
    assert sorted((r.window_start, r["count"]) for r in job.window_aggregates().collect()) == [(at(20), 2), (at(30), 1)]
    assert [r.timestamp for r in job.click_log().collect()] == [at(1)] * 5
